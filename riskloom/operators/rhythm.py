"""Per-customer tenure and payment interval statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import safe_ratio, sum_or_zero
from riskloom.functions.temporal import elapsed_days, elapsed_seconds
from riskloom.operators.columns import PAYMENT_ROLES, ColumnRoles
from riskloom.operators.customers import HOT_CUSTOMER_ROWS
from riskloom.operators.distributions import sample_stddev
from riskloom.operators.joins import join_summary
from riskloom.operators.ordering import SortedRows
from riskloom.operators.quantiles import compute_grouped_quantiles
from riskloom.schema import CUSTOMER
from riskloom.sources.workspace import materialize


def compute_payment_intervals(
    transactions: DataFrame,
    roles: ColumnRoles = PAYMENT_ROLES,
    bulk_rows: int = HOT_CUSTOMER_ROWS,
) -> DataFrame:
    """Compute each customer's tenure in whole days and payment interval statistics in seconds.

    Payments with the same timestamp have an interval of 0. A statistic is null if there are too
    few intervals to compute it. A customer's timestamps are shuffled once, except for hot keys
    (more than ``bulk_rows`` rows), which are range-partitioned so they need not fit in one task.
    The transactions are scanned twice, or three times if there are hot keys.
    """
    timestamps = transactions.filter(F.col(roles.customer).isNotNull()).select(
        F.col(roles.customer).alias(CUSTOMER), F.col(roles.time).alias("time")
    )
    hot_keys = timestamps.groupBy(CUSTOMER).count().filter(F.col("count") > bulk_rows)
    flagged_df = join_summary(timestamps, hot_keys, [CUSTOMER])
    is_hot_key = F.col("count").isNotNull()
    interval_stats = _compute_intervals_single_shuffle(
        flagged_df.filter(~is_hot_key)
    ).unionByName(_compute_intervals_range_partitioned(flagged_df.filter(is_hot_key)))
    return interval_stats.select(
        CUSTOMER,
        "timed_payments",
        "tenure_days",
        "gap_mean",
        "gap_median",
        "gap_max",
        "gap_std",
        safe_ratio("gap_std", "gap_mean", None).alias("gap_variation"),
    )


def _build_partial_aggregates(payment_count: Column, interval: Column) -> list[Column]:
    """Build the count, tenure and interval aggregates, except for the median.

    ``payment_count`` is an aggregate that counts payments with a timestamp. ``interval`` holds only
    positive intervals; the number of zero intervals is inferred from the count.
    """
    interval_count = payment_count - 1
    positive_count = F.count(interval)
    positive_sum_sq_dev = F.zeroifnull(
        sample_stddev(interval) ** 2 * (positive_count - 1)
    )
    zero_correction = F.zeroifnull(
        safe_ratio(
            F.avg(interval) ** 2 * positive_count * (interval_count - positive_count),
            interval_count,
        )
    )
    return [
        payment_count.alias("timed_payments"),
        elapsed_days(F.min("time"), F.max("time")).alias("tenure_days"),
        safe_ratio(sum_or_zero(interval), interval_count, None).alias("gap_mean"),
        F.when(interval_count > 0, F.zeroifnull(F.max(interval))).alias("gap_max"),
        F.sqrt(
            safe_ratio(positive_sum_sq_dev + zero_correction, interval_count - 1, None)
        ).alias("gap_std"),
    ]


def _compute_intervals_single_shuffle(timestamps: DataFrame) -> DataFrame:
    """Compute interval statistics in one shuffle, for customers with a bounded row count."""
    previous_time = F.lag("time").over(Window.partitionBy(CUSTOMER).orderBy("time"))
    intervals_df = timestamps.withColumn("gap", elapsed_seconds(previous_time, "time"))
    sorted_intervals = F.sort_array(F.collect_list("gap"))
    median_rank = (F.count("gap") - 1) / 2
    low, high = (
        F.get(sorted_intervals, round_fn(median_rank).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return intervals_df.groupBy(CUSTOMER).agg(
        *_build_partial_aggregates(
            F.count("time"), F.when(F.col("gap") > 0, F.col("gap"))
        ),
        (low + (high - low) / 2).alias("gap_median"),
    )


def _compute_intervals_range_partitioned(timestamps: DataFrame) -> DataFrame:
    """Compute interval statistics for hot keys, spreading each customer across tasks.

    Duplicate timestamps are pre-aggregated. The result matches the single-shuffle version.
    """
    timestamp_counts = timestamps.groupBy(CUSTOMER, "time").agg(
        F.count("time").alias("payments")
    )
    # A null timestamp sorts first, so the earliest non-null timestamp still gets a null lag value.
    sorted_df = (
        SortedRows.of(timestamp_counts, ["time"], [CUSTOMER])
        .with_neighbours("time")
        .rows
    )
    interval = elapsed_seconds("previous_time", "time").alias("gap")
    intervals_df = materialize(sorted_df.select(CUSTOMER, "time", "payments", interval))

    interval_stats = intervals_df.groupBy(CUSTOMER).agg(
        *_build_partial_aggregates(F.sum("payments"), F.col("gap"))
    )
    zero_intervals = intervals_df.filter(F.col("payments") > 1).select(
        CUSTOMER, F.lit(0.0), F.col("payments") - 1
    )
    weighted_intervals = intervals_df.select(
        CUSTOMER, "gap", F.lit(1).alias("copies")
    ).union(zero_intervals)
    medians = compute_grouped_quantiles(
        weighted_intervals, [CUSTOMER], "gap", copies="copies", gap_median=0.5
    )
    return interval_stats.join(medians, CUSTOMER, "left")
