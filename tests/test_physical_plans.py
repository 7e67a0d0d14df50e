"""Check the physical plan properties that jobs need in order to scale on a cluster."""

import re

import pytest

from riskloom.plans import (
    customers,
    evaluation,
    exploration,
    inputs,
    labels,
    preparation,
    scoring,
)
from riskloom.sources.workspace import materialize
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_scanned_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    "job",
    [
        customers.customer_profile,
        customers.rank_customers_by_value,
        customers.merge_feature_blocks,
        evaluation.roc_curve,
        evaluation.precision_recall_curve,
        exploration.value_counts,
        labels.label_payments,
        labels.mann_whitney_rfm,
        preparation.impute_payments,
        scoring.score_customer_book,
        scoring.validate_requests,
    ],
)
def test_plan_has_no_single_partition_python_udf_or_cross_join(spark, small_dir, job):
    main_plan = get_physical_plan(job(spark, small_dir)).split("===== Subqueries")[0]
    assert not re.search(
        "SinglePartition|EvalPython|CartesianProduct|NestedLoopJoin", main_plan
    )


def test_rfm_scans_three_columns_and_shuffles_partial_aggregates_once(
    spark, small_dir, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(inputs, "materialize", materialize_spy)
    assert not get_scanned_columns(
        get_physical_plan(customers.net_rfm(spark, small_dir))
    )
    [plan] = plans
    assert plan.count("ReadSchema") == 1
    assert get_scanned_columns(plan) == {
        "customer_id",
        "amount",
        "transaction_start_time",
    }
    assert plan.count("hashpartitioning") == 1 and "partial_sum" in plan


def test_top_categories_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(exploration.top_categories(spark, small_dir))
    assert re.search(r"row_number\(\), 21, Partial", plan)


def test_label_join_does_not_force_broadcast_of_unbounded_table(spark, small_dir):
    assert "Broadcast" not in get_physical_plan(labels.label_payments(spark, small_dir))


def test_encoding_new_payments_needs_no_shuffle(spark, small_dir):
    plan = get_physical_plan(preparation.encode_new_payments(spark, small_dir))
    assert "partitioning" not in plan and "GreaterThanOrEqual(loaded_at" in plan


def test_labelled_payments_support_predicate_pushdown(spark, small_dir):
    filtered_df = labels.label_payments(spark, small_dir).filter(
        "transaction_id = 'TX-1'"
    )
    plan = get_physical_plan(filtered_df.drop("loaded_at"))
    assert (
        "EqualTo(transaction_id,TX-1)" in plan
        and "loaded_at" not in get_scanned_columns(plan)
    )
