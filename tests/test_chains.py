import math
from pathlib import Path

import pandas as pd
import pytest

from riskloom.plans import chains, evaluation, scoring
from tests.support import assert_same_rows, pairwise_auc, to_tuples


def list_stage_files(stage_dir: Path) -> set[Path]:
    """Return a stage's part files. Spark uses unique names per write, so a rerun changes them."""
    return set(stage_dir.rglob("part-*"))


def test_all_customers_are_scored_and_model_generalises(spark, medium_dir):
    scores = chains.train_and_score_customers(spark, medium_dir).toPandas()
    customer_ids = pd.read_parquet(f"{medium_dir}/payments.parquet")[
        "customer_id"
    ].dropna()
    assert sorted(scores["customer_id"]) == sorted(set(customer_ids))
    assert (
        scores["is_high_risk"].isna() == (scores["data_split"] == "unlabelled")
    ).all()
    assert scores["risk_probability"].between(0, 1).all()
    test_split = scores[scores["data_split"] == "test"]
    assert len(test_split) == math.ceil(scores["is_high_risk"].count() / 5)
    assert (
        pairwise_auc(test_split["is_high_risk"], test_split["risk_probability"]) > 0.6
    )


def test_saved_model_reproduces_chain_scores(spark, odd_dir, tmp_path):
    chain_df = chains.train_and_score_customers(spark, odd_dir, str(tmp_path))
    model_path = str(tmp_path / "model")
    book_df = scoring.score_customer_book(spark, odd_dir, model_path=model_path)
    assert_same_rows(
        *(
            to_tuples(df.select("customer_id", "risk_probability"))
            for df in (book_df, chain_df)
        )
    )
    with pytest.raises(ValueError, match="as text, not bigint"):
        evaluation.evaluate_stored_model(spark, odd_dir, model_path=model_path)


def test_resumed_chain_reruns_only_incomplete_stages(spark, odd_dir, tmp_path):
    initial_rows = to_tuples(
        chains.train_and_score_customers(spark, odd_dir, str(tmp_path))
    )
    stage_files = {
        name: list_stage_files(tmp_path / name)
        for name in ("profiles", "labelled", "model", "scores")
    }
    for incomplete_stage in ("model", "scores"):
        (tmp_path / incomplete_stage / "_SUCCESS").unlink()

    # The first two stages are checkpointed, so the source tables are no longer needed.
    resumed_df = chains.train_and_score_customers(
        spark, str(tmp_path / "no-tables"), str(tmp_path)
    )
    assert_same_rows(to_tuples(resumed_df), initial_rows)
    reused_stages = [
        name
        for name, files in stage_files.items()
        if files == list_stage_files(tmp_path / name)
    ]
    assert reused_stages == ["profiles", "labelled"]


def test_proxy_label_chain_responds_to_every_request(spark, odd_dir, tmp_path):
    responses_df = chains.proxy_label_to_served_model(spark, odd_dir, str(tmp_path))
    validation_df = scoring.validate_requests(spark, odd_dir).selectExpr(
        "request_id", "verdict = 'valid'"
    )
    assert_same_rows(
        to_tuples(responses_df.select("request_id", "accepted")),
        to_tuples(validation_df),
    )
    responses_pdf = responses_df.toPandas()
    assert (
        responses_pdf["risk_probability"].between(0, 1) == responses_pdf["accepted"]
    ).all()
    assert (responses_pdf["reason"].isna() == responses_pdf["accepted"]).all()

    test_metrics = pd.read_parquet(tmp_path / "run_metrics").query(
        "data_split == 'test'"
    )
    assert set(test_metrics["model_name"]) == {"logistic", "forest"}
    assert test_metrics.loc[test_metrics["cv_score"].idxmax(), "roc_auc"] > 0.7
    batch_df = scoring.score_requests_batch(
        spark, odd_dir, model_path=str(tmp_path / "models/serving")
    )
    assert_same_rows(
        to_tuples(responses_df.where("accepted").select(batch_df.columns)),
        to_tuples(batch_df),
    )
