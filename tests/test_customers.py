from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.operators import customers, incremental
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import create_local_dataframe
from tests.support import assert_same_rows, to_tuples

PAYMENTS_SCHEMA = "customer_id string, transaction_start_time timestamp_ntz, amount double, category string"


@pytest.fixture
def payments(spark):
    rows = [
        ("A", datetime(2024, 1, 1, 23), 100.0, "x"),
        ("A", datetime(2024, 1, 9, 23), -40.0, "y"),
        ("B", datetime(2024, 1, 10, 1), 50.0, "y"),
        ("C", datetime(2024, 1, 2), -10.0, None),
        ("C", datetime(2024, 1, 5, 12), float("nan"), "z"),
        ("D", None, None, None),
        (None, datetime(2024, 1, 3), 7.0, "x"),
    ]
    return create_local_dataframe(spark, rows, PAYMENTS_SCHEMA)


def test_features_match_hand_computed_values(payments):
    features_df = customers.customer_features(payments)
    assert_same_rows(
        to_tuples(features_df),
        [
            ("A", 0, 2, 100.0, 30.0, 70 * 2**0.5, 100.0, -40.0, 2, 60.0),
            ("B", 0, 1, 50.0, 50.0, 0.0, 50.0, 50.0, 1, 50.0),
            ("C", 4, 2, 0.0, -10.0, 0.0, -10.0, -10.0, 2, -10.0),
            ("D", None, 1, 0.0, None, 0.0, None, None, 1, 0.0),
        ],
    )
    expected_rfm = [
        ("A", 1, 2, 60.0),
        ("B", 1, 1, 50.0),
        ("C", 5, 2, -10.0),
        ("D", None, 1, 0.0),
    ]
    assert_same_rows(to_tuples(customers.net_rfm(features_df)), expected_rfm)


@pytest.mark.parametrize("bulk_rows", [0, 1, 100])
def test_profiles_match_hand_computed_values(payments, bulk_rows):
    profiles_df = customers.customer_profile(
        payments, categories=["category"], bulk_rows=bulk_rows
    )
    columns = [
        "amount_count",
        "amount_median",
        "transaction_frequency_days",
        "most_common_category",
    ]
    assert_same_rows(
        to_tuples(profiles_df.select("customer_id", *columns)),
        [
            ("A", 2, 30.0, 4.0, "x"),
            ("B", 1, 50.0, 0.0, "y"),
            ("C", 1, -10.0, 1.5, "z"),
            ("D", 0, 0.0, 0.0, None),
        ],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("broadcast_bound", [10_000, 3])
def test_skew_handling_does_not_change_profiles(
    spark, odd_dir, limit_broadcasts, broadcast_bound
):
    limit_broadcasts(broadcast_bound)
    payments = read_table(spark, odd_dir, "payments")
    profiles_df = customers.customer_profile(payments, bulk_rows=10)
    assert_same_rows(
        to_tuples(profiles_df), to_tuples(customers.customer_profile(payments))
    )


def test_refresh_recency_uses_default_for_customers_without_payments(spark, payments):
    customers_df = create_local_dataframe(
        spark, [("C", 1), ("D", 1), ("E", 1)], "customer_id string, recency long"
    )
    refreshed_df = customers.refresh_recency(customers_df, payments)
    assert_same_rows(
        to_tuples(refreshed_df), [("C", True, 34), ("D", True, None), ("E", False, 180)]
    )


def test_merged_stddev_is_numerically_stable_with_large_mean(spark):
    def make_batch_totals(amounts, batch_id):
        df = create_local_dataframe(
            spark, [("A", None, 1e12 + a, None) for a in amounts], PAYMENTS_SCHEMA
        )
        return incremental.batch_totals(df, F.lit(batch_id))

    merged_df = incremental.merge_totals(
        make_batch_totals([1, 2], "a"), make_batch_totals([3, 4, 5], "b")
    )
    assert incremental.features_from_totals(merged_df).first()[
        "std_amount"
    ] == pytest.approx(2.5**0.5)
