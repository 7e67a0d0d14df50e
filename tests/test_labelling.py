import numpy as np
import pandas as pd
import pytest

from riskloom.learning import proxy_labels
from riskloom.operators import risk
from riskloom.plans import inputs_sql, labels
from riskloom.plans.customers import build_customer_features
from riskloom.plans.inputs import load_payment_features
from riskloom.schema import RFM
from riskloom.sources.workspace import create_local_dataframe
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    cluster_means,
    standardize_log_rfm,
    nearest_centre,
    read_csv,
    read_json,
    standardized,
    to_tuples,
)


def validate_and_collect(result_df, rfm_sql: str, data_dir: str) -> pd.DataFrame:
    assert result_df.columns == ["customer_id", *RFM, "cluster", "is_high_risk"]
    assert_matches_sql(
        result_df.select("customer_id", *RFM), f"FROM {rfm_sql}", data_dir
    )
    return result_df.toPandas()


def assert_converged(points: np.ndarray, customers_pdf: pd.DataFrame) -> None:
    clusters = customers_pdf["cluster"].to_numpy()
    assert set(clusters) == {0, 1, 2}
    assert (nearest_centre(points, cluster_means(points, clusters)) == clusters).all()


def test_ratio_labeller(spark, odd_dir, tmp_path):
    result_df = labels.proxy_target_ratio(spark, odd_dir, str(tmp_path))
    customers_pdf = validate_and_collect(result_df, inputs_sql.SPENDING_RFM, odd_dir)
    recency, frequency, monetary = (customers_pdf[name] for name in RFM)
    q1, q3 = monetary.quantile([0.25, 0.75])
    capped = np.log1p(monetary.clip(upper=q3 + 1.5 * (q3 - q1)))
    assert_converged(
        standardized(recency.fillna(recency.median()), frequency, capped), customers_pdf
    )

    clusters = customers_pdf.groupby("cluster")
    scores = (
        0.5 * clusters["recency"].mean() / recency.max()
        + 0.3 * (1 - clusters["frequency"].mean() / frequency.max())
        + 0.2 * (1 - clusters["monetary"].median() / monetary.max())
    )
    assert (
        customers_pdf["is_high_risk"] == (customers_pdf["cluster"] == scores.idxmax())
    ).all()

    [summary] = read_json(tmp_path / "reports/summary")
    flagged = customers_pdf["is_high_risk"]
    assert (
        summary["total_customers"]
        == len(customers_pdf)
        == len(read_csv(tmp_path / "target.csv"))
    )
    assert summary["high_risk"] == pytest.approx(
        {"count": flagged.sum(), "share": flagged.mean()}
    )
    assert summary["chosen_cluster"] == scores.idxmax()
    assert [entry["risk_score"] for entry in summary["clusters"]] == pytest.approx(
        scores.tolist()
    )
    assert [
        entry["customer_count"] for entry in summary["clusters"]
    ] == clusters.size().tolist()


def test_ratio_labeller_reads_feature_job_output(spark, small_dir, tmp_path):
    build_customer_features(spark, small_dir, str(tmp_path))
    features_path = str(tmp_path / "customer_features.csv")
    result_df = labels.proxy_target_ratio(
        spark, str(tmp_path), features_path=features_path
    )
    assert_same_rows(
        to_tuples(result_df), to_tuples(labels.proxy_target_ratio(spark, small_dir))
    )


def test_ratio_labeller_rejects_invalid_features(spark, small_dir):
    features_df = load_payment_features(spark, small_dir)
    with pytest.raises(ValueError, match="at least 10"):
        proxy_labels.label_by_ratio(features_df.limit(9))
    with pytest.raises(ValueError, match="lacks monetary"):
        proxy_labels.label_by_ratio(features_df.drop("monetary"))


def test_recency_labeller(spark, odd_dir, tmp_path):
    result_df = labels.proxy_target_recency(spark, odd_dir, str(tmp_path))
    customers_pdf = validate_and_collect(result_df, inputs_sql.NET_RFM, odd_dir)
    assert_converged(
        standardized(*(customers_pdf[name] for name in RFM)), customers_pdf
    )
    avg_recency = customers_pdf.groupby("cluster")["recency"].mean()
    assert (
        customers_pdf["is_high_risk"]
        == (customers_pdf["cluster"] == avg_recency.idxmax())
    ).all()
    reported = {
        c["cluster"]: c["avg_recency"] for c in read_json(tmp_path / "reports/clusters")
    }
    assert reported == pytest.approx(avg_recency.to_dict())

    payments_pdf = pd.read_parquet(tmp_path / "labelled_payments")
    assert len(payments_pdf) == len(pd.read_parquet(f"{odd_dir}/payments.parquet"))
    expected = payments_pdf["customer_id"].map(
        customers_pdf.set_index("customer_id")["is_high_risk"]
    )
    assert payments_pdf["is_high_risk"].equals(expected)


def test_zscore_labeller_merges_into_existing_summary(spark, odd_dir, tmp_path):
    summary_df = create_local_dataframe(
        spark, [("CU-GAP", 1.0), ("CU-GONE", 2.0)], "customer_id string, x double"
    )
    summary_df.write.parquet(str(tmp_path / "customer_summary"))
    result_df = labels.proxy_target_zscore(spark, odd_dir, str(tmp_path))
    customers_pdf = validate_and_collect(result_df, inputs_sql.NET_RFM, odd_dir)
    assert_converged(standardize_log_rfm(customers_pdf), customers_pdf)
    means = customers_pdf.groupby("cluster")[list(RFM)].mean()
    scores = ((means - means.mean()) / means.std()) @ [0.4, -0.3, -0.3]
    assert (
        customers_pdf["is_high_risk"] == (customers_pdf["cluster"] == scores.idxmax())
    ).all()

    merged_pdf = pd.read_parquet(tmp_path / "labelled_customers").set_index(
        "customer_id"
    )
    assert (
        merged_pdf.loc["CU-GONE", "is_high_risk"] == 0
        and merged_pdf.loc["CU-GAP", "frequency"] == 1
    )
    assert read_json(tmp_path / "reports/coverage") == [
        {"customer_count": 2, "unlabelled_count": 1}
    ]
    assert {
        record["measure"]
        for record in read_json(tmp_path / "reports/class_differences")
    } == set(RFM)


def test_agreement_counts_match_individual_labeller_runs(spark, odd_dir):
    features_df = load_payment_features(spark, odd_dir).checkpoint()
    risk_labels = {
        name: labeller(features_df)
        .customers.toPandas()
        .set_index("customer_id")["is_high_risk"]
        for name, labeller in proxy_labels.LABELLERS.items()
    }
    net_amount = features_df.toPandas().set_index("customer_id")["total_amount"]
    risk_labels = pd.DataFrame(
        risk_labels | {"quantile": net_amount > net_amount.quantile(0.75)}
    ).astype(bool)
    pairs = labels.labeller_agreement(spark, odd_dir).collect()
    assert len(pairs) == 6
    for pair in pairs:
        a = risk_labels[pair.labeller_a]
        b = risk_labels[pair.labeller_b]
        assert pair[2:6] == (
            (a & b).sum(),
            (a & ~b).sum(),
            (~a & b).sum(),
            (~a & ~b).sum(),
        )


def test_labellers_handle_missing_timestamps_and_amounts(spark, blank_dir):
    assert labels.labeller_agreement(spark, blank_dir).count() == 6


@pytest.mark.parametrize(
    "recencies, others, expected",
    [
        ([10, 20, 30], 2, [1, 1, 1]),
        ([10, 20, 30, 40, 50, 60], 3, [0, 0, 0, 1, 1, 1]),
        ([10, 30, 30, 30, None], 1, [0, 1, 1, 1, 0]),
        ([0, 0, 0], 1, [0, 0, 0]),
    ],
)
def test_rebalances_labels_only_above_60_percent_high_risk(
    spark, recencies, others, expected
):
    rows = [(recency, 2, 1) for recency in recencies] + [(999, 1, 0)] * others
    df = create_local_dataframe(
        spark, rows, "recency long, frequency long, is_high_risk int"
    )
    assert [
        row.is_high_risk for row in risk.rebalance_labels(df).collect()
    ] == expected + [0] * others


@pytest.mark.parametrize(
    "scorer", [risk.risk_by_ratio, risk.risk_by_zscore, risk.risk_by_recency]
)
def test_breaks_risk_ties_by_lowest_segment_id(spark, scorer):
    rows = [(segment, 5, 2, 0.1) for segment in (7, 3, 9)]
    df = create_local_dataframe(
        spark, rows, "segment int, recency long, frequency long, monetary double"
    )
    assert [
        row.segment for row in scorer(df, "segment").where("is_riskiest").collect()
    ] == [3]
