"""Exact-size stratified holdout sets and folds, and class weights.

Every row gets a deterministic pseudo-random value from its key. Within a class, each split is a
contiguous range of these values, so only the boundary values must be computed. The table itself is
never shuffled or sorted, and the result does not depend on its partitioning or row order. Rows
that share a key stay in the same split.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import indicator, deterministic_uniform
from riskloom.operators.columns import require_columns
from riskloom.operators.quantiles import find_values_at_ranks
from riskloom.schema import CLASSES, CUSTOMER, DEFAULT_SEED, LABEL

TEST_FRACTION = Fraction(1, 5)
TRAIN, TEST = "train", "test"


def filter_labelled_rows(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return the rows whose label is 0 or 1. Raise an error if the label column is missing."""
    require_columns(df, [label_col])
    return df.filter(F.col(label_col).isin(*CLASSES))


def allocate_holdout_sizes(
    class_sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate ceil(fraction * n) rows proportionally across classes, by largest remainder."""
    total_count = sum(class_sizes.values())
    holdout_count = math.ceil(fraction * total_count)
    quotas = {
        label: Fraction(holdout_count * size, total_count or 1)
        for label, size in class_sizes.items()
    }
    holdout_sizes = {label: math.floor(quota) for label, quota in quotas.items()}
    labels_by_remainder = sorted(
        quotas, key=lambda label: quotas[label] % 1, reverse=True
    )
    for label in labels_by_remainder[: holdout_count - sum(holdout_sizes.values())]:
        holdout_sizes[label] += 1
    return holdout_sizes


def assign_stratified_splits(
    df: DataFrame,
    key_col: str = CUSTOMER,
    label_col: str = LABEL,
    test_share: Fraction = TEST_FRACTION,
    folds: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the labelled rows with a ``data_split`` and, for training rows, a ``fold``.

    Within a class, fold sizes differ by at most one.
    """

    def get_split_sizes(class_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        test_sizes = allocate_holdout_sizes(class_sizes, test_share)
        return {
            label: [
                test_size,
                *(
                    (class_sizes[label] - test_size + fold) // folds
                    for fold in range(folds)
                ),
            ]
            for label, test_size in test_sizes.items()
        }

    labelled_df = filter_labelled_rows(df, label_col).withColumn(
        "_draw", deterministic_uniform(key_col, seed)
    )
    split_index = F.col("_part")
    return (
        labelled_df.withColumn(
            "_part",
            _assign_split_index(
                labelled_df, F.col("_draw"), label_col, get_split_sizes
            ),
        )
        .withColumn("data_split", F.when(split_index == 0, TEST).otherwise(TRAIN))
        .withColumn("fold", F.when(split_index > 0, split_index - 1))
        .drop("_draw", "_part")
    )


def _assign_split_index(
    df: DataFrame,
    random_value: Column,
    label_col: str,
    get_split_sizes: Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]],
) -> Column:
    """Return each row's split index, given the split sizes for each class."""

    def get_boundary_ranks(class_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        """Return the end rank of every split except the last, or -1 for leading empty splits."""
        return {
            label: [end - 1 for end in accumulate(sizes[:-1])]
            for label, sizes in get_split_sizes(class_sizes).items()
        }

    class_sizes, boundaries = find_values_at_ranks(
        df,
        {label: F.when(F.col(label_col) == label, random_value) for label in CLASSES},
        lambda sizes: {
            label: set(ranks) - {-1}
            for label, ranks in get_boundary_ranks(sizes).items()
        },
    )
    boundaries_exceeded = [
        indicator(
            (F.col(label_col) == label)
            & (random_value > boundaries[label].get(rank, 0.0))
        )
        for label, ranks in get_boundary_ranks(class_sizes).items()
        for rank in ranks
    ]
    return sum(boundaries_exceeded)


def summarize_splits(
    split_df: DataFrame, feature_count: int, label_col: str = LABEL
) -> DataFrame:
    """Return row and class counts per ``data_split``, along with the feature count."""
    class_counts = [
        F.count_if(F.col(label_col) == label).alias(f"class_{label}_count")
        for label in CLASSES
    ]
    counts_df = split_df.groupBy("data_split").agg(
        F.count("*").alias("row_count"), *class_counts
    )
    return counts_df.withColumn("feature_count", F.lit(feature_count))


def compute_class_weights(class_sizes: Sequence[int]) -> list[float]:
    """Compute per-class row weights that give every non-empty class the same total weight."""
    mean_class_size = sum(class_sizes) / max(1, sum(size > 0 for size in class_sizes))
    return [mean_class_size / size if size else 0.0 for size in class_sizes]


def with_balanced_weights(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return the labelled rows with a balanced ``class_weight`` column."""
    df = filter_labelled_rows(df, label_col)
    class_sizes = df.agg(
        *(F.count_if(F.col(label_col) == label) for label in CLASSES)
    ).first()
    return df.withColumn(
        "class_weight",
        F.lit(compute_class_weights(class_sizes))[F.col(label_col).cast("int")],
    )
