"""Single-pass approximations with known error, for tables where exact results are too expensive.

Each scan task builds a sketch. Sketches are merged in two stages, first into a fixed number of
buckets, so the merge scales to any number of scan tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import safe_ratio
from riskloom.operators.columns import (
    Series,
    Statistics,
    numbers,
    summarize,
    summary_structs,
)
from riskloom.operators.curves import CHANCE, scored_cases

_PARTS = 256

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# Quantile sketches have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 4000

# Number of evenly spaced quantiles used to approximate each bucket's distribution.
_VALUES_PER_COLUMN = 2000
_SCORES_PER_CLASS = 500


def estimate_distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and HyperLogLog distinct count estimate."""
    # Hash the values first: the sketch skips empty strings, which must count as a value here.
    hashes = {
        name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in columns
    }
    sketches = _summarize_parts(
        rows,
        hashes,
        lambda _, value: {
            "n": F.count(value),
            "sketch": F.hll_sketch_agg(value, _REGISTER_BITS),
        },
    )
    return sketches.groupBy("column_name").agg(
        F.sum("n").alias("non_null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def estimate_quantiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles of each column, with a rank error of at most 0.05%."""
    sketches = _summarize_parts(
        rows,
        numbers(columns),
        lambda _, value: {
            "n": F.count(value),
            "values": _quantile_sketch(value, _VALUES_PER_COLUMN),
        },
    )
    window = Window.partitionBy("column_name")
    cdf = F.try_divide(
        F.sum("n").over(window.orderBy("value")), F.sum("n").over(window)
    )
    estimates = [
        F.min(F.when(F.col("share") >= p / 100, F.col("value"))) for p in percentiles
    ]
    merged = (
        sketches.select("column_name", "n", F.explode_outer("values").alias("value"))
        .withColumn("share", cdf)
        .groupBy("column_name")
        .agg(
            _row_count_from_sketch(F.sum("n"), _VALUES_PER_COLUMN).alias("value_count"),
            F.array(estimates).alias("estimates"),
        )
    )
    percentile_cols = F.posexplode(F.lit(list(percentiles))).alias(
        "at", "percent_point"
    )
    return merged.select("*", percentile_cols).select(
        "column_name",
        "percent_point",
        "value_count",
        F.get("estimates", "at").alias("estimate"),
    )


def estimate_roc_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return exact class counts and ROC-AUC to within 0.003, without sorting the predictions.

    In each bucket, a class's scores are approximated by 500 evenly spaced quantiles. This bounds
    the CDF error at 0.0015 regardless of score distribution or ties, which fixed-width bins cannot
    guarantee.
    """
    sketches = (
        scored_cases(predictions)
        .groupBy(*by, "y_true", _part())
        .agg(
            F.count("*").alias("n"),
            _quantile_sketch("y_proba", _SCORES_PER_CLASS).alias("scores"),
        )
    )
    is_positive = F.col("y_true") == 1
    cumulative_window = Window.partitionBy(*by).orderBy("score")
    tie_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    positives, negatives = (
        F.sum(F.when(in_class, F.col("n")).otherwise(0))
        for in_class in (is_positive, ~is_positive)
    )
    negatives_below = negatives.over(cumulative_window) - negatives.over(tie_window) / 2
    pairs = positives.cast("double") * negatives
    return (
        sketches.select(*by, "y_true", "n", F.explode("scores").alias("score"))
        .withColumn("wins", F.when(is_positive, F.col("n") * negatives_below))
        .groupBy(*by)
        .agg(
            _row_count_from_sketch(positives, _SCORES_PER_CLASS).alias("positives"),
            _row_count_from_sketch(negatives, _SCORES_PER_CLASS).alias("negatives"),
            safe_ratio(F.least(F.sum("wins"), pairs), pairs, CHANCE).alias(
                "roc_auc_estimate"
            ),
        )
    )


def _part() -> Column:
    return (F.spark_partition_id() % _PARTS).alias("_part")


def _summarize_parts(
    rows: DataFrame, series: Series, statistics: Statistics
) -> DataFrame:
    """Compute partial aggregates, one row per series and bucket.

    An extra empty bucket ensures that empty input still yields a row per series.
    """
    structs = summary_structs(series, statistics)
    partials = (
        rows.groupBy(_part()).agg(structs.alias("lines")).select(F.inline("lines"))
    )
    return partials.union(summarize(rows.limit(0), structs))


def _quantile_sketch(value: Column | str, count: int) -> Column:
    """Return an aggregate of the approximate medians of ``count`` equal-frequency bins."""
    midpoints = ",".join(str((i + 0.5) / count) for i in range(count))
    probabilities = F.split(F.lit(midpoints), ",").cast("array<double>")
    return F.percentile_approx(value, probabilities, _RANK_ACCURACY)


def _row_count_from_sketch(weight: Column, sketch_size: int) -> Column:
    """Recover the exact row count, given that each quantile is weighted by its bucket's count."""
    return F.call_function("div", weight, F.lit(sketch_size))
