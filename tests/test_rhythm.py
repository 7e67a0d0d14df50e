"""Check that payment interval stats are the same whether a customer spans one partition or many."""

import random
from datetime import datetime, timedelta

import pytest

from riskloom.operators import ordering
from riskloom.operators.rhythm import compute_payment_intervals
from riskloom.plans.customers_sql import PAYMENT_INTERVAL_STATS
from riskloom.schema import CUSTOMER, PAYMENT_TIME, PAYMENTS
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize
from tests.support import add_rows, assert_matches_sql

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

START = datetime(2025, 3, 9)

# Synthetic payment times for each customer, in seconds after START.
OFFSET_SECONDS_BY_CUSTOMER = {
    "reseller": [None, None, *random.Random(1).choices(range(0, 10**6, 7919), k=300)],
    "all at once": [5] * 20,
    "never timed": [None] * 20,
    "even": range(0, 36_000, 3600),
    "EVEN ": [0, 0.000001, 0.3, 90_000, 90_000, None],
    "twice": [7, 7],
    "once": [1, None],
    "": [None],
    None: range(50),
}


@pytest.fixture
def payments(spark, tmp_path):
    rows = [
        {
            CUSTOMER: customer,
            PAYMENT_TIME: None if offset is None else START + timedelta(seconds=offset),
        }
        for customer, offsets in OFFSET_SECONDS_BY_CUSTOMER.items()
        for offset in offsets
    ]
    add_rows(tmp_path, "payments", rows[::2], PAYMENTS)
    add_rows(tmp_path, "payments", rows[1::2], PAYMENTS)
    return read_table(spark, str(tmp_path), "payments")


@pytest.mark.parametrize("bulk_rows", [0, 10, 1000])
def test_intervals_are_independent_of_hot_key_threshold(payments, tmp_path, bulk_rows):
    assert_matches_sql(
        compute_payment_intervals(payments, bulk_rows=bulk_rows),
        PAYMENT_INTERVAL_STATS,
        tmp_path,
    )


def test_intervals_match_sql_when_hot_keys_exceed_broadcast_limit(
    payments, tmp_path, limit_broadcasts
):
    limit_broadcasts(0)
    assert_matches_sql(
        compute_payment_intervals(payments, bulk_rows=10),
        PAYMENT_INTERVAL_STATS,
        tmp_path,
    )


def test_empty_input_returns_no_intervals(payments):
    assert compute_payment_intervals(
        payments.filter("customer_id = 'nobody'")
    ).isEmpty()


@pytest.mark.parametrize(
    "options, expected", [({}, set()), ({"bulk_rows": 20}, {"reseller"})]
)
def test_only_hot_keys_are_range_partitioned(payments, monkeypatch, options, expected):
    range_partitioned_keys = set()

    def materialize_spy(df):
        materialized_df = materialize(df)
        range_partitioned_keys.update(
            row[CUSTOMER] for row in materialized_df.collect()
        )
        return materialized_df

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    compute_payment_intervals(payments, **options)
    assert range_partitioned_keys == expected
