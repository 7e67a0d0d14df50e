"""Rank customer segments by risk and derive a binary label from the ranking.

Customers have ``recency``, ``frequency`` and ``monetary`` (RFM) columns. A long time since the last
payment, low frequency and low monetary value indicate high risk.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import (
    as_number,
    clip,
    indicator,
    number_literal,
    round_half_even,
    safe_ratio,
)
from riskloom.operators.columns import numbers, global_aggregate, stack
from riskloom.operators.distributions import sample_stddev
from riskloom.operators.quantiles import (
    compute_grouped_quantiles,
    compute_column_quantiles,
)
from riskloom.schema import CUSTOMER, LABEL, RFM
from riskloom.sources.workspace import settle

# Weights of recency, frequency and monetary value in the two risk scores.
RATIO_WEIGHTS = (0.5, 0.3, 0.2)
ZSCORE_WEIGHTS = (0.4, 0.3, 0.3)


def compute_segment_profile(
    customers: DataFrame, segment: str, measures: Sequence[str] = RFM
) -> DataFrame:
    """Compute count, mean, sample stddev, min and max per segment and measure, to two decimals."""
    return (
        stack(customers, numbers(measures), "measure", [segment])
        .groupBy(segment, "measure")
        .agg(
            F.count("*").alias("customer_count"),
            round_half_even(F.avg("value")).alias("mean_value"),
            round_half_even(F.stddev_samp("value")).alias("std_value"),
            round_half_even(F.min("value")).alias("min_value"),
            round_half_even(F.max("value")).alias("max_value"),
        )
    )


def _compute_segment_means(
    customers: DataFrame, segment: str, *extra_aggs: Column
) -> DataFrame:
    mean_aggs = [F.avg(name).alias(f"avg_{name}") for name in RFM]
    return customers.groupBy(segment).agg(
        F.count("*").alias("customer_count"), *mean_aggs, *extra_aggs
    )


def has_highest_score(segments: DataFrame, segment: str, score_col: str) -> Column:
    """Flag the top-scoring segment, ranking nulls last and breaking ties by lowest segment ID."""
    sort_key = F.struct(F.col(score_col).isNull(), -F.col(score_col), segment)
    return F.col(segment) == global_aggregate(segments, F.min(sort_key)[segment])


def _with_risk_score(segments: DataFrame, segment: str, score: Column) -> DataFrame:
    scored_df = segments.withColumn("risk_score", score)
    return scored_df.withColumn(
        "is_riskiest", has_highest_score(scored_df, segment, "risk_score")
    )


def risk_by_recency(customers: DataFrame, segment: str) -> DataFrame:
    """Score each segment by its mean recency alone."""
    return _with_risk_score(
        settle(_compute_segment_means(customers, segment)),
        segment,
        F.col("avg_recency"),
    )


def risk_by_zscore(
    customers: DataFrame, segment: str, weights: Sequence[float] = ZSCORE_WEIGHTS
) -> DataFrame:
    """Score segments by the z-scores of their RFM means across segments, ignoring segment size."""
    segments = settle(_compute_segment_means(customers, segment))
    mean_cols = [f"avg_{name}" for name in RFM]
    stats_df = segments.agg(
        *(F.array(F.avg(name), sample_stddev(name)) for name in mean_cols)
    )
    recency, frequency, monetary = (
        weight * F.zeroifnull(safe_ratio(F.col(name) - mean, number_literal(stddev)))
        for name, weight, (mean, stddev) in zip(mean_cols, weights, stats_df.first())
    )
    return _with_risk_score(segments, segment, recency - frequency - monetary)


def risk_by_ratio(
    customers: DataFrame, segment: str, weights: Sequence[float] = RATIO_WEIGHTS
) -> DataFrame:
    """Score each segment from 0 to 1, normalizing by the RFM maxima across all customers."""
    max_aggs = [F.max(name).alias(f"max_{name}") for name in RFM]
    medians = compute_grouped_quantiles(
        customers, [segment], "monetary", median_monetary=0.5
    )
    segments = settle(
        _compute_segment_means(customers, segment, *max_aggs).join(
            medians, segment, "left"
        )
    )
    total_count, *max_values = segments.agg(
        F.sum("customer_count"), *(F.max(f"max_{name}") for name in RFM)
    ).first()
    recency, frequency, monetary = (
        safe_ratio(stat_col, number_literal(max_value), None)
        for stat_col, max_value in zip(
            ("avg_recency", "avg_frequency", "median_monetary"), max_values
        )
    )
    terms = (recency, 1 - frequency, 1 - monetary)
    score = sum(weight * F.zeroifnull(term) for weight, term in zip(weights, terms))
    segments = segments.withColumn(
        "customer_pct", 100.0 * F.col("customer_count") / total_count
    )
    return _with_risk_score(
        segments.drop(*(f"max_{name}" for name in RFM)), segment, clip(score, 0, 1)
    )


def label_riskiest(
    customers: DataFrame, scores: DataFrame, segment: str, label: str = LABEL
) -> DataFrame:
    """Add a label that is 1 for customers in the segment that ``scores`` flags as riskiest."""
    riskiest_segments = [row[segment] for row in scores.filter("is_riskiest").take(1)]
    return customers.withColumn(
        label, indicator(F.col(segment).isin(riskiest_segments))
    )


def rebalance_labels(
    customers: DataFrame,
    initial_label: str = LABEL,
    max_positive_rate: Fraction = Fraction(3, 5),
    cutoff_quantile: float = 0.6,
) -> DataFrame:
    """Set the final label, shrinking the positive class if it exceeds ``max_positive_rate``.

    In that case, customers stay positive only if their inactivity score (high recency and low
    frequency) is at or above the ``cutoff_quantile`` of the positive class.
    """
    is_positive = F.col(initial_label) == 1
    total_count, positive_count, max_recency, max_frequency = customers.agg(
        F.count("*"),
        F.count_if(is_positive),
        F.max(F.when(is_positive, F.col("recency"))),
        F.max(F.when(is_positive, F.col("frequency"))),
    ).first()
    if positive_count <= max_positive_rate * total_count:
        return customers.withColumn(LABEL, F.col(initial_label))
    recency_score = F.try_divide("recency", number_literal(max_recency))
    low_frequency_score = 1 - F.try_divide("frequency", number_literal(max_frequency))
    inactivity_score = F.when(is_positive, (recency_score + low_frequency_score) / 2)
    [threshold] = compute_column_quantiles(customers, inactivity_score, cutoff_quantile)
    return customers.withColumn(
        LABEL, indicator(inactivity_score >= number_literal(threshold))
    )


def label_by_quantile(
    customers: DataFrame,
    column: str = "amount_sum",
    quantile: float = 0.75,
    label: str = LABEL,
) -> DataFrame:
    """Add the column's quantile as ``threshold``, and a label that is 1 strictly above it.

    This heuristic labels high spenders as positive, the opposite of the segment risk scores.
    """
    threshold = number_literal(*compute_column_quantiles(customers, column, quantile))
    exceeds_threshold = indicator(as_number(column) > threshold)
    return customers.drop(label).withColumns(
        {"threshold": threshold, label: exceeds_threshold}
    )


def attach_target(
    customers: DataFrame, join_key: str, *targets: DataFrame
) -> DataFrame:
    """Left-join target tables on customer ID. Null labels become 0 and set ``label_missing``."""
    for target in targets:
        customers = customers.join(
            target.withColumnRenamed(CUSTOMER, join_key), join_key, "left"
        )
    return customers.withColumns(
        {LABEL: F.zeroifnull(LABEL), "label_missing": F.col(LABEL).isNull()}
    )


def compute_label_coverage(customers_with_target: DataFrame) -> DataFrame:
    """Count total and unlabelled customers in the output of ``attach_target``."""
    return customers_with_target.agg(
        F.count("*").alias("customer_count"),
        F.count_if("label_missing").alias("unlabelled_count"),
    )
