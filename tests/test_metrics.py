import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import comparison, estimates
from riskloom.plans import customers, evaluation, evaluation_sql, exploration, labels
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import create_local_dataframe
from tests.support import assert_matches_sql, assert_same_rows, pairwise_auc, to_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def six_cases(spark):
    """Return predictions with one score tied across classes and one exactly at the threshold."""
    scored = [(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.5), (0, 0.3), (0, 0.1)]
    rows = [(y_true, int(p > 0.5), p) for y_true, p in scored] + [(None, 1, 0.8)]
    return create_local_dataframe(spark, rows, "y_true int, y_pred int, y_proba double")


def test_roc_curves_match_sql_across_partition_boundaries(spark, medium_dir, configure):
    configure("spark.sql.shuffle.partitions", "61")
    assert_matches_sql(
        evaluation.roc_curve(spark, medium_dir), evaluation_sql.ROC_CURVES, medium_dir
    )


def test_mann_whitney_matches_pairwise_reference(spark, odd_dir):
    customers_pdf = customers.net_rfm(spark, odd_dir).toPandas()
    customers_pdf = customers_pdf.merge(
        read_table(spark, odd_dir, "customer_labels").toPandas()
    )
    results = labels.mann_whitney_rfm(spark, odd_dir).collect()
    assert len(results) == 3
    for result in results:
        valid_pdf = customers_pdf.dropna(subset=[result.measure, "is_high_risk"])
        positives, negatives = (
            valid_pdf[result.measure][valid_pdf["is_high_risk"] == y] for y in (1, 0)
        )
        n = len(valid_pdf)
        num_pairs = len(positives) * len(negatives)
        u = (
            pairwise_auc(valid_pdf["is_high_risk"], valid_pdf[result.measure])
            * num_pairs
        )
        tie_term = sum(t**3 - t for t in Counter(valid_pdf[result.measure]).values())
        z = (abs(u - num_pairs / 2) - 0.5) / math.sqrt(
            num_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
        )
        assert result[1:7] == pytest.approx(
            (len(positives), len(negatives), positives.mean(), negatives.mean(), u, z)
        )
        assert result.p_value == pytest.approx(math.erfc(z / math.sqrt(2)), abs=1e-6)
        assert result.significant == (result.p_value < 0.05)


def test_mann_whitney_handles_degenerate_samples(spark):
    df = create_local_dataframe(
        spark,
        [(0, 2.0, None, None), (1, 2.0, 1.0, None), (1, 2.0, 3.0, None)],
        "is_high_risk int, tied double, one_class double, empty double",
    )
    assert_same_rows(
        to_tuples(comparison.mann_whitney(df, df.columns[1:])),
        [
            ("tied", 2, 1, 2.0, 2.0, 1.0, None, None, False),
            ("one_class", 2, 0, 2.0, None, 0.0, None, None, False),
            ("empty", 0, 0, None, None, 0.0, None, None, False),
        ],
    )


def test_label_agreement_matches_hand_computed_values(spark):
    label_pairs = [(1, 1)] * 20 + [(1, 0)] * 5 + [(0, 1)] * 10 + [(0, 0)] * 15
    agreement_df = comparison.label_agreement(
        create_local_dataframe(spark, label_pairs, "x int, y int"), ["x", "y"]
    )
    assert_same_rows(to_tuples(agreement_df), [("x", "y", 20, 5, 10, 15, 50, 0.7, 0.4)])


def test_estimated_auc_is_accurate_across_score_distributions(spark):
    rng, size = np.random.default_rng(5), 8000
    y_true = (rng.random(size) < 0.2).astype(int)
    scores = 1 / (1 + np.exp(-rng.normal(y_true)))
    runs = {
        "smooth": (y_true, scores),
        "squeezed": (y_true, 0.5 + scores * 1e-12),
        "tied": (y_true, scores.round(1)),
        "mostly_one_score": (y_true, np.maximum(scores, 0.8)),
        "tiny": ([1, 0, 1, 0, 0], [0.9, 0.4, 0.4, 0.1, 0.95]),
        "one_class": ([0, 0], [0.1, 0.2]),
    }
    run_pdfs = [
        pd.DataFrame({"run": run, "y_true": y, "y_proba": p})
        for run, (y, p) in runs.items()
    ]
    actual = estimates.estimate_roc_auc(
        spark.createDataFrame(pd.concat(run_pdfs)), ["run"]
    ).collect()
    assert len(actual) == len(runs)
    for run, positives, negatives, estimate in actual:
        y, p = runs[run]
        assert (positives, negatives) == (sum(y), len(y) - sum(y))
        assert estimate == (
            pytest.approx(pairwise_auc(y, p), abs=0.003) if positives else 0.5
        )


def test_estimates_account_for_skewed_partitions(spark, monkeypatch):
    monkeypatch.setattr(estimates, "_PARTS", 3)
    df = spark.range(60_000, numPartitions=6).where("id < 10000 OR id % 50 = 0")
    values = np.array([n for n in range(60_000) if n < 10_000 or n % 50 == 0])
    for _, percentile, count, value in to_tuples(
        estimates.estimate_quantiles(df, ["id"], [1, 50, 99])
    ):
        assert count == len(values)
        assert (values <= value).mean() == pytest.approx(percentile / 100, abs=0.0006)
    [(_, count, distinct_count)] = to_tuples(
        estimates.estimate_distinct_counts(df.union(df), ["id"])
    )
    assert count == 2 * len(values) and distinct_count == pytest.approx(
        len(values), rel=0.03
    )


def test_estimates_handle_empty_dataframe(spark):
    empty_df = spark.range(0)
    assert to_tuples(estimates.estimate_distinct_counts(empty_df, ["id"])) == [
        ("id", 0, 0)
    ]
    assert to_tuples(estimates.estimate_quantiles(empty_df, ["id"], [50])) == [
        ("id", 50, 0, None)
    ]


def test_estimated_auc_of_logged_runs(spark, odd_dir):
    predictions_pdf = (
        read_table(spark, odd_dir, "model_predictions").toPandas().dropna()
    )
    expected = {
        run: (
            pairwise_auc(run_pdf["y_true"], run_pdf["y_proba"])
            if run_pdf["y_true"].nunique() > 1
            else 0.5
        )
        for run, run_pdf in predictions_pdf.groupby(["run_id", "data_split"])
    }
    actual = {
        row[:2]: row[-1]
        for row in to_tuples(evaluation.estimate_roc_auc(spark, odd_dir))
    }
    assert actual == pytest.approx(expected, abs=0.003)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "blank_dir"])
def test_estimated_counts_and_quantiles_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    payments_pdf = read_table(spark, data_dir, "payments").toPandas()
    counts = to_tuples(exploration.estimate_distinct_counts(spark, data_dir))
    quantiles = to_tuples(exploration.estimate_quantiles(spark, data_dir))
    assert (len(counts), len(quantiles)) == (10, 25)
    for name, non_null_count, estimate in counts:
        assert non_null_count == payments_pdf[name].count()
        assert estimate == pytest.approx(payments_pdf[name].nunique(), rel=0.03)
    for name, percentile, non_null_count, estimate in quantiles:
        values = payments_pdf[name].dropna()
        assert non_null_count == len(values) and (estimate is None) == values.empty
        assert (values < estimate).sum() <= (
            percentile / 100 + 0.001
        ) * non_null_count + 1
        assert (values <= estimate).sum() >= (
            percentile / 100 - 0.001
        ) * non_null_count - 1
