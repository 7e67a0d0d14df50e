import pytest
from pyspark.sql import functions as F

from riskloom.operators import columns, joins
from riskloom.operators.columns import ColumnRoles
from riskloom.sources.workspace import create_local_dataframe
from tests.support import assert_same_rows, get_physical_plan, to_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_detect_roles_prefers_customer_column_over_earlier_id_column():
    column_names = [
        "TransactionId",
        "CustomerId",
        "TransactionDate",
        "TransactionAmount",
        "Value",
    ]
    assert columns.detect_roles(column_names) == ColumnRoles(
        "CustomerId", "TransactionDate", "TransactionAmount"
    )
    assert columns.detect_roles(column_names, amount="Value").amount == "Value"
    assert columns.detect_roles(["user_id", "time", "price"]).customer == "user_id"
    with pytest.raises(ValueError, match="amount"):
        columns.detect_roles(["user_id", "time"])


def test_selects_columns_by_type_and_validates_columns_and_row_count(spark):
    df = create_local_dataframe(
        spark, [("a", 1, 1.0, None)], "id string, n int, x double, day date"
    )
    assert columns.columns_of_kind(df, "number", exclude=["n"]) == ["x"]
    assert columns.columns_of_kind(df, "time") == ["day"]
    with pytest.raises(ValueError, match="lacks recency"):
        columns.require_columns(df, ["id", "recency"])
    with pytest.raises(ValueError, match="at least 2"):
        columns.require_rows(df, 2)


@pytest.fixture
def hot_rows(spark):
    """Return skewed data where a third of the rows are identical and a third have a null key."""
    bucket = F.col("id") % 3
    join_key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id") % 400)
    return spark.range(0, 9000, 1, 24).select(
        join_key.alias("key"), (F.col("id") * bucket).alias("x")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(300).select(
        F.col("id").cast("int").alias("key"), (-F.col("id")).alias("y")
    )


def test_salted_join_matches_left_join_and_distributes_hot_keys(hot_rows, lookup):
    joined_df = joins.join_lookup(hot_rows, lookup, ["key"])
    assert_same_rows(
        to_tuples(joined_df), to_tuples(hot_rows.join(lookup, "key", "left"))
    )
    partition_ids = joined_df.select(
        F.spark_partition_id().alias("task"), "y"
    ).toPandas()["task"]
    assert partition_ids.value_counts(normalize=True).max() < 0.25


@pytest.mark.parametrize(
    "bound, is_broadcast", [(100_000, True), (10_000, True), (1000, False)]
)
def test_join_summary_broadcasts_only_within_threshold(
    limit_broadcasts, hot_rows, lookup, bound, is_broadcast
):
    limit_broadcasts(bound)
    joined_df = joins.join_summary(hot_rows, lookup, ["key"])
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
    assert_same_rows(
        to_tuples(joined_df), to_tuples(hot_rows.join(lookup, "key", "left"))
    )


@pytest.mark.parametrize("bound", [1000, 1])
def test_recode_uses_per_column_mappings(spark, limit_broadcasts, bound):
    limit_broadcasts(bound)
    codes_df = spark.createDataFrame(
        [("colour", "a", 1), ("colour", "", 2), ("size", "a", 3)],
        "source_column string, category string, code int",
    )
    df = create_local_dataframe(
        spark, [("a", "a", 1), ("", "", 2), (None, "A", 3)], "c string, s string, n int"
    )
    recoded_df = joins.recode(df, codes_df, {"c": "colour", "s": "size"})
    assert_same_rows(to_tuples(recoded_df), [(1, 3, 1), (2, None, 2), (None, None, 3)])


def test_merge_feature_tables_zero_fills_only_numeric_columns(spark):
    left_df = create_local_dataframe(spark, [("a", 1), ("b", 2)], "key string, n int")
    right_df = create_local_dataframe(
        spark, [("b", 0.5, "x"), ("c", 1.5, "y")], "key string, x double, t string"
    )
    expected = [("a", 1, 0.0, None), ("b", 2, 0.5, "x"), ("c", 0, 1.5, "y")]
    assert_same_rows(
        to_tuples(joins.merge_feature_tables([left_df, right_df], "key")), expected
    )
