"""Exact, linearly interpolated quantiles without collecting a column on a single node.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. Instead:

* ``compute_exact_quantiles`` handles a fixed set of columns. It builds a histogram and iteratively
  refines the bin containing each target rank. Only bin counts are shuffled, and the number of
  passes (usually two or three) depends on the precision of the values, not on the row count.
* ``compute_grouped_quantiles`` handles any number of groups, using cumulative counts over sorted
  distinct values.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import as_number
from riskloom.operators.columns import Series, aliased
from riskloom.operators.ordering import SortedRows

QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5

# The value range is unknown on the first pass, so it uses log-scale bins. Doubles span about 2,100
# powers of two, which bounds the number of bins.
_BINS_PER_DOUBLING = 32
_MIN_EXPONENT = -1075
_BINS_PER_REFINEMENT = 4096


class _ValueRange(NamedTuple):
    """A series' values from ``low`` to ``high``; ``start`` is the first value's zero-based rank."""

    key: Hashable
    low: float = -math.inf
    high: float = math.inf
    start: int = 0
    size: int = 0

    def bin_of(self, value: Column) -> Column:
        if math.isinf(self.low):
            biased_exponent = F.zeroifnull(F.log2(F.abs(value))) - _MIN_EXPONENT
            return F.signum(value) * F.rint(biased_exponent * _BINS_PER_DOUBLING)
        return F.rint(
            (value - self.low) / (self.high - self.low) * _BINS_PER_REFINEMENT
        )


def find_values_at_ranks(
    rows: DataFrame,
    series: Series,
    select_ranks: Callable[[Mapping[Hashable, int]], Mapping[Hashable, Iterable[int]]],
) -> tuple[dict[Hashable, int], dict[Hashable, dict[int, float]]]:
    """Return each series' size and its values at the selected zero-based ranks, ignoring nulls.

    ``select_ranks`` receives the sizes computed in the first pass.
    """
    bins_by_range = _split_into_bins(rows, series, [_ValueRange(key) for key in series])
    sizes = {
        value_range.key: sum(bin_range.size for bin_range in bins)
        for value_range, bins in bins_by_range.items()
    }
    target_ranks = {
        _ValueRange(key): set(ranks) for key, ranks in select_ranks(sizes).items()
    }
    values = {key: {} for key in series}
    while True:
        unresolved_ranks = defaultdict(set)
        for value_range, ranks in target_ranks.items():
            for rank in ranks:
                bin_range = bins_by_range[value_range][
                    bisect_right(
                        bins_by_range[value_range], rank, key=lambda b: b.start
                    )
                    - 1
                ]
                if rank == bin_range.start or bin_range.low == bin_range.high:
                    values[value_range.key][rank] = bin_range.low
                elif rank == bin_range.start + bin_range.size - 1:
                    values[value_range.key][rank] = bin_range.high
                else:
                    unresolved_ranks[bin_range].add(rank)
        if not unresolved_ranks:
            return sizes, values
        target_ranks = unresolved_ranks
        bins_by_range = _split_into_bins(rows, series, list(target_ranks))


def _split_into_bins(
    rows: DataFrame, series: Series, ranges: list[_ValueRange]
) -> dict[_ValueRange, list[_ValueRange]]:
    """Split each disjoint range into its non-empty bins, sorted ascending, in a single pass."""
    col_names = {key: f"_{index}" for index, key in enumerate(series)}
    bin_exprs = defaultdict(list)
    for index, value_range in enumerate(ranges):
        value = F.col(col_names[value_range.key])
        bin_fields = aliased(
            {"span": F.lit(index), "bin": value_range.bin_of(value), "value": value}
        )
        bin_exprs[value_range.key].append(
            F.when(
                value.between(value_range.low, value_range.high), F.struct(*bin_fields)
            )
        )
    histogram_df = (
        rows.select(
            *(series[key].cast("double").alias(col_names[key]) for key in bin_exprs)
        )
        .select(
            F.inline(F.array(*(F.coalesce(*exprs) for exprs in bin_exprs.values())))
        )
        .filter(F.col("span").isNotNull())
        .groupBy("span", "bin")
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .drop("bin")
    )
    bins_by_range = {value_range: [] for value_range in ranges}
    for index, low, high, size in sorted(histogram_df.collect()):
        bins_by_range[ranges[index]].append((low, high, size))
    return {
        value_range: [
            _ValueRange(value_range.key, low, high, start, size)
            for (low, high, size), start in zip(
                bins,
                accumulate((size for _, _, size in bins), initial=value_range.start),
            )
        ]
        for value_range, bins in bins_by_range.items()
    }


def compute_exact_quantiles(
    rows: DataFrame, series: Series, probabilities: Sequence[float]
) -> dict[Hashable, list[float | None]]:
    """Compute each series' quantiles, interpolated at zero-based rank p * (n - 1).

    The quantiles are None for a series with no non-null values.
    """
    if not series:
        return {}

    def get_fractional_ranks(size: int) -> list[Decimal]:
        # Use Decimal so that 0.6 * 5 is exactly rank 3. Binary representation error could shift
        # a threshold off the value it should equal.
        return [Decimal(str(p)) * (size - 1) for p in probabilities] if size else []

    def get_bounding_ranks(sizes: Mapping[Hashable, int]) -> dict[Hashable, list[int]]:
        return {
            key: [
                round_fn(rank)
                for rank in get_fractional_ranks(size)
                for round_fn in (math.floor, math.ceil)
            ]
            for key, size in sizes.items()
        }

    def interpolate(values_by_rank: Mapping[int, float], rank: Decimal) -> float:
        low = values_by_rank[math.floor(rank)]
        high = values_by_rank[math.ceil(rank)]
        return low if low == high else low + (high - low) * float(rank % 1)

    sizes, values = find_values_at_ranks(rows, series, get_bounding_ranks)
    null_quantiles = [None] * len(probabilities)
    return {
        key: [interpolate(values[key], rank) for rank in get_fractional_ranks(size)]
        or null_quantiles
        for key, size in sizes.items()
    }


def compute_column_quantiles(
    rows: DataFrame, value: Column | str, *probabilities: float
) -> list[float | None]:
    """Run ``compute_exact_quantiles`` on a single column."""
    return compute_exact_quantiles(rows, {"value": as_number(value)}, probabilities)[
        "value"
    ]


def compute_iqr_fences[T: (float, Column)](
    q1: T | None, q3: T | None, multiplier: float = IQR_MULTIPLIER
) -> tuple[T | None, T | None]:
    """Return the outlier fences, ``multiplier`` interquartile ranges beyond the quartiles."""
    if q1 is None:
        return None, None
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def compute_grouped_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: Column | str,
    copies: str | None = None,
    **probabilities: float,
) -> DataFrame:
    """Return one row per group with non-null values, and a quantile column per named probability.

    ``copies`` optionally names a frequency column with the number of observations per row.
    """
    value_counts = (
        rows.groupBy(*by, as_number(value).alias("_value"))
        .agg((F.sum(copies) if copies else F.count("*")).alias("_copies"))
        .filter(F.col("_value").isNotNull())
    )
    cumulative_df = (
        SortedRows.of(value_counts, ["_value"], by)
        .with_running_sums(_seen="_copies")
        .rows
    )

    def build_quantile_expr(probability: float) -> Column:
        rank = F.lit(Decimal(str(probability))) * (F.col("_seen_total") - 1)
        low = F.min(F.when(F.col("_seen") > F.floor(rank), F.col("_value")))
        high = F.min(F.when(F.col("_seen") > F.ceil(rank), F.col("_value")))
        return low + (high - low) * F.min((rank % 1).cast("double"))

    return cumulative_df.groupBy(*by).agg(
        *(build_quantile_expr(p).alias(name) for name, p in probabilities.items())
    )
