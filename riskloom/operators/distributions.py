"""Descriptive statistics, box plots, histograms and correlations for numeric columns."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import as_number, clip, number_literal, safe_ratio
from riskloom.operators.columns import (
    Series,
    aliased,
    summarize,
    summarize_each,
    summary_structs,
)
from riskloom.operators.joins import join_summary
from riskloom.operators.quantiles import (
    IQR_MULTIPLIER,
    QUARTILES,
    compute_exact_quantiles,
    compute_iqr_fences,
    compute_grouped_quantiles,
)
from riskloom.sources.workspace import settle


def sample_stddev(value: Column | str) -> Column:
    """Return a sample standard deviation aggregate.

    The result is exactly 0 for constant input and null for fewer than two values.
    """
    # Merging partial means introduces floating-point error, even for a constant column.
    return F.stddev_samp(value) * (F.min(value) < F.max(value)).cast("double")


@dataclass(frozen=True)
class Distributions:
    """A DataFrame's numeric series and their exact quartiles, reused across reports."""

    rows: DataFrame
    series: Series
    key_names: Sequence[str]
    quartiles: Mapping[Hashable, Sequence[float | None]]

    @classmethod
    def of(
        cls, df: DataFrame, series: Series, key_names: Sequence[str] = ("column_name",)
    ) -> Self:
        """Compute exact quartiles. ``key_names`` lists the columns that identify a series."""
        return cls(
            df, series, key_names, compute_exact_quantiles(df, series, QUARTILES)
        )

    def describe(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, max and quartiles per series."""
        return summarize(self.rows, self.description_lines())

    def box_stats(self, iqr_multiplier: float = IQR_MULTIPLIER) -> DataFrame:
        """Return quartiles, IQR fences, whiskers (extremes within the fences) and outlier stats."""
        return summarize(self.rows, self.box_lines(iqr_multiplier))

    def description_lines(self) -> Column:
        """Return the aggregate expression that produces the rows of ``describe``."""

        def build_aggregates(key: Hashable, value: Column) -> dict[str, Column]:
            p25, p50, p75 = map(number_literal, self.quartiles[key])
            return {
                "value_count": F.count(value),
                "mean_value": F.avg(value),
                "std_value": sample_stddev(value),
                "min_value": F.min(value),
                "p25": p25,
                "p50": p50,
                "p75": p75,
                "max_value": F.max(value),
            }

        return summary_structs(self.series, build_aggregates, self.key_names)

    def box_lines(self, iqr_multiplier: float = IQR_MULTIPLIER) -> Column:
        """Return the aggregate expression that produces the rows of ``box_stats``."""

        def build_aggregates(key: Hashable, value: Column) -> dict[str, Column]:
            q1, median, q3 = map(number_literal, self.quartiles[key])
            low, high = self._fences(key, iqr_multiplier)
            is_inlier = value.between(low, high)
            return {
                "q1": q1,
                "median_value": median,
                "q3": q3,
                "iqr": q3 - q1,
                "lower_fence": low,
                "upper_fence": high,
                **_whiskers_and_outliers(value, is_inlier),
                "outlier_pct": safe_ratio(
                    100.0 * F.count_if(~is_inlier), F.count(value), None
                ),
            }

        return summary_structs(self.series, build_aggregates, self.key_names)

    def without_outliers(self, iqr_multiplier: float = IQR_MULTIPLIER) -> Series:
        """Return the series with values outside the IQR fences set to null."""
        return {
            key: F.when(value.between(*self._fences(key, iqr_multiplier)), value)
            for key, value in self.series.items()
        }

    def _fences(self, key: Hashable, iqr_multiplier: float) -> list[Column]:
        q1, _, q3 = self.quartiles[key]
        return [
            number_literal(fence)
            for fence in compute_iqr_fences(q1, q3, iqr_multiplier)
        ]


def grouped_box_stats(
    df: DataFrame,
    by: Sequence[str],
    column: str = "value",
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per group.

    Scales to any number of groups. Groups with only null values are omitted.
    """
    values = df.select(*by, column).dropna()
    quartiles = dict(zip(("q1", "median_value", "q3"), QUARTILES))
    is_inlier = F.col(column).between(
        *compute_iqr_fences(F.col("q1"), F.col("q3"), iqr_multiplier)
    )
    return (
        join_summary(
            values, compute_grouped_quantiles(values, by, column, **quartiles), by
        )
        .groupBy(*by, *quartiles)
        .agg(*aliased(_whiskers_and_outliers(F.col(column), is_inlier)))
    )


def _whiskers_and_outliers(value: Column, is_inlier: Column) -> dict[str, Column]:
    return {
        "lower_whisker": F.min(F.when(is_inlier, value)),
        "upper_whisker": F.max(F.when(is_inlier, value)),
        "outlier_count": F.count_if(~is_inlier),
    }


def _bin_range(value: Column) -> dict[str, Column]:
    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    low = F.min(value) - padding
    high = F.max(value) + padding
    # For a very large constant, the padding is lost to floating-point rounding.
    return {"low": low, "extent": F.when(low == high, 1.0).otherwise(high - low)}


def _bin_number(value: Column, low: Column, extent: Column, bins: int) -> Column:
    return clip(F.floor(bins * (value - low) / extent), high=bins - 1).cast("int")


def histograms(
    df: DataFrame,
    by: str,
    column: str = "value",
    bins: int = 50,
    count_name: str = "value_count",
) -> DataFrame:
    """Compute an equal-width histogram over each group's min-max range, including empty bins.

    The last bin includes its upper edge. A constant group's range is padded by 0.5 on both sides.
    """
    values = df.select(by, F.col(column).cast("double")).dropna()
    ranges = settle(values.groupBy(by).agg(*aliased(_bin_range(F.col(column)))))
    low, extent = F.col("low"), F.col("extent")
    counts = (
        join_summary(values, ranges, [by])
        .groupBy(by, _bin_number(F.col(column), low, extent, bins).alias("bin_no"))
        .agg(F.count("*").alias(count_name))
    )
    return (
        ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(counts, [by, "bin_no"], "left")
        .select(
            by,
            "bin_no",
            (low + F.col("bin_no") * extent / bins).alias("bin_start"),
            (extent / bins).alias("bin_width"),
            F.zeroifnull(count_name).alias(count_name),
        )
    )


def density_grids(df: DataFrame, series: Series, by: str, bins: int = 20) -> DataFrame:
    """Compute a 2D histogram per group for each pair of series, omitting empty cells.

    Each series is split into equal-width bins over its global range, so all groups share the axes.
    """
    ranges = summarize_each(df, series, lambda _, value: _bin_range(value)).collect()
    bin_indices = {
        name: _bin_number(
            series[name], number_literal(low), number_literal(extent), bins
        )
        for name, low, extent in ranges
    }
    bin_starts = {
        name: number_literal(low) + bin_indices[name] * number_literal(extent) / bins
        for name, low, extent in ranges
    }

    def build_axis(axis: str, name: str) -> list[Column]:
        fields = {
            "measure": F.lit(name),
            "bin": bin_indices[name],
            "start": bin_starts[name],
        }
        return [column.alias(f"{axis}_{suffix}") for suffix, column in fields.items()]

    cells = [
        F.struct(*build_axis("x", x), *build_axis("y", y))
        for x, y in combinations(series, 2)
    ]
    binned = df.select(by, F.inline(F.array(cells))).dropna()
    return binned.groupBy(binned.columns).agg(F.count("*").alias("row_count"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns in a single pass.

    Each pair uses the rows where both values are non-null. The correlation is null if either
    column is constant on those rows.
    """
    return summarize(df, correlation_structs(columns))


def correlation_structs(columns: Sequence[str]) -> Column:
    """Return the aggregate expression that produces the rows of ``correlation_matrix``."""
    structs = []
    for pair in combinations_with_replacement(columns, 2):
        x, y = map(as_number, pair)
        if pair[0] == pair[1]:
            r = F.when(F.min(x) < F.max(x), 1.0)
        else:
            x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
            both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
            stddev_product = F.sqrt(F.var_pop(x) * F.var_pop(y))
            r = F.when(both_vary, F.try_divide(F.covar_pop(x, y), stddev_product))
        stats = aliased({"pair_count": F.count(x), "correlation": r})
        for a, b in sorted({pair, pair[::-1]}):
            structs.append(
                F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), *stats)
            )
    return F.array(structs)
