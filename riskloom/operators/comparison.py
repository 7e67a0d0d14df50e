"""Compare the two classes of a binary label and measure agreement between labels."""

from collections.abc import Hashable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import (
    number_literal,
    round_half_even,
    safe_ratio,
    two_sided_p_value,
)
from riskloom.operators.columns import numbers, numbers_by_group, stack, summarize_each
from riskloom.operators.curves import pairs_won
from riskloom.operators.ordering import SortedRows
from riskloom.operators.quantiles import compute_exact_quantiles
from riskloom.schema import CLASSES, LABEL
from riskloom.sources.workspace import create_local_dataframe


def compare_classes(
    df: DataFrame, measures: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute count, mean, sample stddev and median per class and measure, to two decimals."""
    series = numbers_by_group(measures, label_col, CLASSES)
    medians = compute_exact_quantiles(df, series, [0.5])
    summary_df = summarize_each(
        df,
        series,
        lambda key, value: {
            "customer_count": F.count(value),
            "mean_value": round_half_even(F.avg(value)),
            "std_value": round_half_even(F.stddev_samp(value)),
            "median_value": round_half_even(number_literal(medians[key][0])),
        },
        key_names=(label_col, "measure"),
    )
    return summary_df.filter(F.col("customer_count") > 0)


def mann_whitney(
    df: DataFrame, measures: Sequence[str], label_col: str = LABEL, alpha: float = 0.05
) -> DataFrame:
    """Run a two-sided Mann-Whitney U test of class 1 against class 0 for each measure.

    The p-value uses the normal approximation with tie and continuity corrections. It is null if a
    class is empty or all values are equal.
    """
    value = F.col("value")
    positives = F.col("ones")
    negatives = F.col("zeros")
    counts_df = (
        stack(
            df.filter(F.col(label_col).isin(*CLASSES)),
            numbers(measures),
            "measure",
            [label_col],
        )
        .filter(value.isNotNull())
        .groupBy("measure", "value")
        .agg(
            F.count_if(F.col(label_col) == 1).alias("ones"),
            F.count_if(F.col(label_col) == 0).alias("zeros"),
        )
    )
    # Add a zero-count row per measure so measures with no values still appear in the result.
    padding_df = create_local_dataframe(
        df.sparkSession, [(m, None, 0, 0) for m in measures], counts_df.schema
    )
    tie_count = (positives + negatives).cast("double")
    totals_df = (
        SortedRows.of(counts_df.union(padding_df), ["value"], ["measure"])
        .with_running_sums(zeros_so_far="zeros")
        .rows.groupBy("measure")
        .agg(
            F.sum(positives).alias("n1"),
            F.sum(negatives).alias("n0"),
            F.try_divide(F.sum(value * positives), F.sum(positives)).alias("mean1"),
            F.try_divide(F.sum(value * negatives), F.sum(negatives)).alias("mean0"),
            pairs_won("ones", "zeros", "zeros_so_far").alias("u"),
            F.sum(tie_count * tie_count * tie_count - tie_count).alias("tie_term"),
            (F.count(value) > 1).alias("varies"),
        )
    )
    n = (F.col("n1") + F.col("n0")).cast("double")
    pairs = F.col("n1").cast("double") * F.col("n0")
    variance = pairs / 12 * (n + 1 - F.col("tie_term") / (n * (n - 1)))
    z = (F.abs(F.col("u") - pairs / 2) - 0.5) / F.sqrt(variance)
    return (
        totals_df.withColumn("z", F.when(F.col("varies") & (pairs > 0), z))
        .withColumn("p_value", two_sided_p_value("z"))
        .withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
        .drop("tie_term", "varies")
    )


def label_agreement(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Compute the contingency table, agreement rate and Cohen's kappa per pair of 0/1 labels."""
    pairs = {
        (a, b): F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
        for a, b in combinations(label_cols, 2)
    }
    cells = {
        "both_high": (1, 1),
        "only_a_high": (1, 0),
        "only_b_high": (0, 1),
        "both_low": (0, 0),
    }

    def build_aggregates(_: Hashable, pair: Column) -> dict[str, Column]:
        return {
            name: F.count_if((pair["a"] == a) & (pair["b"] == b))
            for name, (a, b) in cells.items()
        }

    high, only_a, only_b, low = (F.col(name).cast("double") for name in cells)
    kappa_numerator = 2 * (high * low - only_a * only_b)
    kappa_denominator = (high + only_a) * (only_a + low) + (high + only_b) * (
        only_b + low
    )
    customer_count = sum(map(F.col, cells))
    return summarize_each(
        df, pairs, build_aggregates, ("labeller_a", "labeller_b")
    ).withColumns(
        {
            "customer_count": customer_count,
            "agreement": safe_ratio(high + low, customer_count, None),
            "kappa": safe_ratio(kappa_numerator, kappa_denominator, None),
        }
    )
