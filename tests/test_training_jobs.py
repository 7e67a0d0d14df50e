import json
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from riskloom.plans import evaluation, preparation, scoring, training
from riskloom.schema import MODEL_FEATURES
from tests.support import (
    add_rows,
    logistic_probability,
    pairwise_auc,
    penalised_loss,
    read_csv,
    read_json,
    fit_ridge_logistic,
    to_tuples,
)


def read_labelled_profiles(data_dir: str) -> pd.DataFrame:
    profiles = pd.read_parquet(f"{data_dir}/training_profiles.parquet").set_index(
        "customer_id"
    )
    return profiles.dropna(subset="is_high_risk").fillna(0)


def get_validated_splits(
    result: pa.Table, data_dir: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Validate customers, labels and split sizes, then return train and test rows with features."""
    profiles, rows = read_labelled_profiles(data_dir), result.to_pandas().set_index(
        "customer_id"
    )
    assert rows["is_high_risk"].to_dict() == profiles["is_high_risk"].to_dict()
    rows = rows.join(profiles[list(MODEL_FEATURES)])
    train, test = (rows[rows["data_split"] == split] for split in ("train", "test"))
    assert len(test) == math.ceil(len(profiles) / 5) == len(profiles) - len(train)
    return train, test


def balanced_sample_weights(train: pd.DataFrame) -> np.ndarray:
    labels = train["is_high_risk"].to_numpy()
    return (len(labels) / 2 / np.bincount(labels))[labels]


def reference_probabilities(
    train: pd.DataFrame, rows: pd.DataFrame, row_weights=1.0, c=1.0
):
    inputs = train[list(MODEL_FEATURES)].to_numpy(float)
    labels = train["is_high_risk"].to_numpy()
    weights = fit_ridge_logistic(inputs, labels, row_weights, c)
    return logistic_probability(rows[list(MODEL_FEATURES)].to_numpy(float), weights)


def test_fit_logistic_matches_reference_solution(spark, odd_dir):
    train, test = get_validated_splits(
        training.fit_logistic(spark, odd_dir).toArrow(), odd_dir
    )
    expected = reference_probabilities(train, test, balanced_sample_weights(train))
    assert test["risk_probability"].tolist() == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "job, tables", [(training.train_select_register, "medium_dir")]
)
def test_default_experiment_runs_exceed_min_auc(job_result):
    assert len(job_result) == 8 and min(job_result["roc_auc"].to_pylist()) > 0.7


@pytest.mark.parametrize(
    "job, least_auc, is_balanced, slack",
    [
        (training.fit_logistic, 0.7, True, 1e-6),
        (training.fit_decision_tree, 0.6, True, 1e-6),
        # Each tree underpredicts the minority class on its out-of-bag rows (a third of the data).
        (training.fit_random_forest, 0.7, True, 0.1),
        (training.fit_gradient_boosting, 0.7, False, 0.05),
        (training.fit_sampled_boosting, 0.7, False, 0.05),
        (training.fit_balanced_boosting, 0.7, True, 0.05),
    ],
)
@pytest.mark.parametrize("tables", ["medium_dir"])
def test_holdout_auc_and_calibration(
    job_result, medium_dir, least_auc, is_balanced, slack
):
    train, test = get_validated_splits(job_result, medium_dir)
    assert pairwise_auc(test["is_high_risk"], test["risk_probability"]) > least_auc
    assert (test["risk_label"] == (test["risk_probability"] > 0.5)).all()
    weights = balanced_sample_weights(train) if is_balanced else None
    observed_rate, predicted_rate = (
        np.average(train[c], weights=weights)
        for c in ("is_high_risk", "risk_probability")
    )
    assert predicted_rate == pytest.approx(observed_rate, abs=slack)


@pytest.mark.parametrize(
    "job", [training.train_baseline_models, training.train_tuned_models]
)
@pytest.mark.parametrize("tables", ["medium_dir"])
def test_baseline_and_tuned_models_exceed_min_auc(job_result, medium_dir):
    _, test = get_validated_splits(job_result, medium_dir)
    for name in ("logistic", "forest"):
        assert pairwise_auc(test["is_high_risk"], test[f"{name}_probability"]) > 0.7


def test_single_search_registers_model_in_requested_stage(spark, small_dir, tmp_path):
    options = {
        "grids": {"logistic": {"c": [0.1, 1.0]}},
        "searches": ["random"],
        "stage": "Live",
    }
    runs = training.train_select_register(spark, small_dir, str(tmp_path), **options)
    assert to_tuples(runs.select("search_type")) == [("random",)]
    assert pd.read_parquet(tmp_path / "registry/log")["stage"].tolist() == ["Live"]


def test_baseline_training_derives_labels_for_unlabelled_table(
    spark, small_dir, tmp_path
):
    profiles = pq.read_table(f"{small_dir}/training_profiles.parquet").drop(
        "is_high_risk"
    )
    add_rows(tmp_path, "training_profiles", profiles)
    result = training.train_baseline_models(
        spark, str(tmp_path), str(tmp_path / "out")
    ).toPandas()
    stored = pd.read_parquet(tmp_path / "out/labelled")
    assert (
        stored["is_high_risk"]
        == (stored["amount_sum"] > stored["amount_sum"].quantile(0.75))
    ).all()
    assert result["is_high_risk"].sum() == stored["is_high_risk"].sum()


@pytest.mark.parametrize(
    "job, candidates, stored",
    [
        (training.grid_search_logistic, 12, "logistic_grid"),
        (training.random_search_tree, 10, "tree_random"),
    ],
)
def test_search_flags_and_saves_best_model(
    spark, medium_dir, tmp_path, job, candidates, stored
):
    report = job(spark, medium_dir, str(tmp_path)).toPandas()
    [best] = report[report["is_best"]].itertuples()
    assert len(report) == candidates and report["test_roc_auc"].count() == 1
    assert best.cv_score == report["cv_score"].max() > 0.7 and best.test_roc_auc > 0.7
    model_path = str(tmp_path / "models" / stored)
    assert (
        evaluation.evaluate_stored_model(spark, medium_dir, model_path=model_path)
        .first()
        .roc_auc
        > 0.7
    )


def test_catalogue_search_saves_best_models_and_resumes(spark, odd_dir, tmp_path):
    grids = {name: {"trees": [2], "max_depth": [1, 2]} for name in training.FULL_GRIDS}
    grids |= {"logistic": {"c": [0.01, 1.0]}, "tree": {"max_depth": [1, None]}}
    training.full_catalogue_search(
        spark, odd_dir, str(tmp_path), grids={"tree": grids["tree"]}
    )
    tree_files = set((tmp_path / "tree").rglob("part-*"))
    report = training.full_catalogue_search(
        spark, odd_dir, str(tmp_path), grids=grids
    ).toPandas()
    assert set((tmp_path / "tree").rglob("part-*")) == tree_files
    assert report.groupby("model_name").size().to_dict() == dict.fromkeys(grids, 2)
    for name, candidates in report.groupby("model_name"):
        [best] = candidates[candidates["is_best"]].itertuples()
        assert best.cv_score == candidates["cv_score"].max()
        assert (tmp_path / name / "models" / f"{name}_grid" / "_SUCCESS").exists()


def test_train_select_register_compares_runs_and_registers_best(
    spark, odd_dir, tmp_path
):
    data_path = tmp_path / "book.csv"
    read_labelled_profiles(odd_dir).rename(
        columns={"is_high_risk": "defaulted"}
    ).to_csv(data_path)
    small_grid = {"trees": [3], "max_depth": [1, 2]}
    grids = {name: small_grid for name in training.EXPERIMENT_GRIDS} | {
        "logistic": {"c": [0.01, 1.0]}
    }
    options = {
        "data_path": str(data_path),
        "target": "defaulted",
        "experiment": "trial",
    }
    options["exclude"] = ["amount_sum"]
    runs = training.train_select_register(
        spark, odd_dir, str(tmp_path), grids=grids, random_spaces={}, **options
    ).toPandas()

    assert len(runs.groupby(["model_name", "search_type"])) == len(runs) == 8
    assert (runs[["tn", "fp", "fn", "tp"]].sum(axis=1) == runs["test_rows"]).all()
    [best] = runs[runs["is_best"]].itertuples()
    assert best.roc_auc == runs["roc_auc"].max() and best.search_type == "grid"
    assert json.loads(best.params).keys() == grids[best.model_name].keys()
    experiment_dir = tmp_path / "experiments/trial"
    assert read_csv(experiment_dir / "comparison.csv")[
        "roc_auc"
    ].is_monotonic_decreasing
    assert len(list((experiment_dir / "models").iterdir())) == 8
    assert {
        row["feature_count"] for row in read_json(experiment_dir / "reports/splits")
    } == {11}
    [entry] = pd.read_parquet(tmp_path / "registry/log").itertuples()
    assert (entry.version, entry.stage, entry.model_name) == (
        1,
        "Staging",
        best.model_name,
    )
    serving_scores, registry_scores = (
        to_tuples(
            scoring.score_requests_batch(
                spark, odd_dir, model_path=str(tmp_path / name)
            )
        )
        for name in ("models/serving", "registry")
    )
    assert serving_scores and sorted(serving_scores) == sorted(registry_scores)


@pytest.mark.parametrize(
    "job", [training.train_select_register, evaluation.evaluate_stored_model]
)
def test_missing_table_or_target_raises(spark, small_dir, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, small_dir, data_path=str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="lacks defaulted"):
        job(spark, small_dir, target="defaulted")


def test_reloaded_model_scores_match_reference_solution(spark, odd_dir):
    scores = scoring.reload_model_and_score(spark, odd_dir).toPandas()
    assert (
        len(scores)
        == scoring.validate_requests(spark, odd_dir).where("verdict = 'valid'").count()
    )
    assert scores["risk_probability"].equals(scores["fitted_probability"])
    payloads = dict(
        pd.read_parquet(f"{odd_dir}/score_requests.parquet")[
            ["request_id", "payload"]
        ].values
    )
    inputs = pd.DataFrame(
        json.loads(payloads[request_id]) for request_id in scores["request_id"]
    )
    expected = reference_probabilities(read_labelled_profiles(odd_dir), inputs)
    assert scores["risk_probability"].tolist() == pytest.approx(expected, abs=1e-6)


def test_payment_level_model_minimises_penalised_loss(spark, odd_dir):
    payments = pd.read_parquet(f"{odd_dir}/payments.parquet")
    numeric = payments[["amount", "gross_value", "pricing_strategy", "country_code"]]
    numeric = numeric.fillna(numeric.median())
    categorical = payments[["provider_id", "product_category", "channel_id"]]
    scaled = ((numeric - numeric.mean()) / numeric.std(ddof=0)).fillna(0)
    matrix = scaled.join(
        pd.get_dummies(categorical.fillna(categorical.mode().iloc[0]), dtype=float)
    )
    customer_labels = pd.read_parquet(f"{odd_dir}/customer_labels.parquet").set_index(
        "customer_id"
    )
    labels = payments["customer_id"].map(customer_labels["is_high_risk"]).dropna()
    inputs = matrix.loc[labels.index].to_numpy()
    labels = labels.to_numpy()

    model = training.payment_level_model(spark, odd_dir).toPandas().set_index("term")
    assert set(model["training_rows"]) == {len(labels)}
    assert len(model) == 1 + preparation.feature_names(spark, odd_dir).count()
    weights = model.loc[["intercept", *matrix.columns], "coefficient"].to_numpy()
    min_loss = penalised_loss(inputs, labels, fit_ridge_logistic(inputs, labels))
    assert penalised_loss(inputs, labels, weights) == pytest.approx(min_loss, rel=1e-8)
