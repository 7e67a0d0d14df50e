"""Frequency statistics for string columns, aggregated by value first to support any cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.columns import summarize_each

# Cardinality limits for including a column in charts and in customer profiles.
CHART_CARDINALITY_RANGE = (2, 30)
PROFILE_CARDINALITY_LIMIT = 50


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` per group, ``column_name`` and non-null ``category``."""
    # The column position is a cheaper shuffle key than the column name.
    name = F.lit(list(columns))[F.col("position")]
    return (
        df.select(*by, F.posexplode(F.array(*columns)).alias("position", "category"))
        .filter(F.col("category").isNotNull())
        .groupBy(*by, "position", "category")
        .agg(F.count("*").alias("row_count"))
        .select(*by, name.alias("column_name"), "category", "row_count")
    )


def mode_from_counts(condition: Column | None = None) -> Column:
    """Return a mode aggregate over ``count_values`` output, breaking ties by smallest category."""
    sort_key = F.struct(-F.col("row_count"), "category")
    return F.min(sort_key if condition is None else F.when(condition, sort_key))[
        "category"
    ]


def modes_by_group(
    df: DataFrame, aliases: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with the mode of each source column, named by ``aliases``."""
    return (
        count_values(df, list(aliases), by)
        .groupBy(*by)
        .agg(
            *(
                mode_from_counts(F.col("column_name") == src).alias(dst)
                for src, dst in aliases.items()
            )
        )
    )


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's count and its ``share`` of the column's non-null rows."""
    counts = count_values(df, columns)
    # Safe to broadcast: one row per requested column, regardless of table size.
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("filled"))
    return (
        counts.join(F.broadcast(totals), "column_name")
        .withColumn("share", F.col("row_count") / F.col("filled"))
        .drop("filled")
    )


def top_values(
    df: DataFrame,
    columns: Sequence[str],
    top_n: int = 10,
    cardinality_threshold: int = 20,
) -> DataFrame:
    """Return each column's ``top_n`` most frequent values.

    All values are returned for columns with at most ``cardinality_threshold`` distinct values.
    """
    window = Window.partitionBy("column_name")
    rank = F.row_number().over(window.orderBy(F.desc("row_count"), "category"))
    # Spark applies this rank limit within every task before it shuffles by column.
    candidates = (
        count_values(df, columns)
        .withColumn("value_rank", rank)
        .filter(F.col("value_rank") <= max(top_n, cardinality_threshold + 1))
    )
    return (
        candidates.withColumn(
            "is_short", F.count("*").over(window) <= cardinality_threshold
        )
        .filter(F.col("is_short") | (F.col("value_rank") <= top_n))
        .select("column_name", "value_rank", "category", "row_count")
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count and its eligibility for charts and profiles."""
    cardinalities = summarize_each(
        count_values(df, columns),
        {name: F.col("column_name") == name for name in columns},
        lambda _, matches_column: {"distinct_count": F.count_if(matches_column)},
    )
    return cardinalities.withColumns(
        {
            "fits_chart": F.col("distinct_count").between(*CHART_CARDINALITY_RANGE),
            "fits_profile": F.col("distinct_count") < PROFILE_CARDINALITY_LIMIT,
        }
    )
