"""Null imputation, outlier handling and scaling.

Each step fits a few constants per column and applies them as plain expressions, so applying a step
never shuffles and the fitted constants can be reused on other data.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.numeric import as_number, clip, number_literal
from riskloom.operators.columns import Series, columns_of_kind, numbers, summarize_each
from riskloom.operators.frequencies import modes_by_group
from riskloom.operators.quantiles import (
    IQR_MULTIPLIER,
    compute_exact_quantiles,
    compute_iqr_fences,
    compute_column_quantiles,
)
from riskloom.sources.workspace import create_local_dataframe

# Text columns with at least this null ratio are filled with UNKNOWN instead of the mode.
HIGH_MISSING_RATIO = Fraction(1, 10)
UNKNOWN = "Unknown"
FALLBACK_TIMESTAMP = "2023-01-01 00:00:00"


@dataclass(frozen=True)
class Imputation:
    """Fill values and null counts for the columns that contain nulls."""

    fills: Mapping[str, str | float | None]
    gaps: Mapping[str, int]
    row_count: int

    @classmethod
    def learn(cls, df: DataFrame) -> Self:
        """Fit fill values: mode or UNKNOWN for text, median for numbers, maximum for timestamps.

        Nulls are counted first to avoid computing a mode or median for columns that have none.
        """
        time_cols = columns_of_kind(df, "time")
        total, non_null, latest = df.agg(
            F.count("*"),
            F.struct(*(F.count(name).alias(name) for name in df.columns)),
            F.struct(*(F.max(name).cast("string").alias(name) for name in time_cols)),
        ).first()
        null_counts = {
            name: total - non_null[name]
            for name in df.columns
            if non_null[name] < total
        }
        incomplete_df = df.select(list(null_counts))
        text_cols = columns_of_kind(incomplete_df, "text")
        mode_cols = {
            c: c for c in text_cols if null_counts[c] < HIGH_MISSING_RATIO * total
        }
        modes, medians = run_concurrently(
            df.sparkSession,
            lambda: modes_by_group(df, mode_cols).first().asDict() if mode_cols else {},
            lambda: compute_exact_quantiles(
                df, numbers(columns_of_kind(incomplete_df, "number")), [0.5]
            ),
        )
        fill_values = {
            **{name: modes.get(name, UNKNOWN) for name in text_cols},
            **{name: median for name, [median] in medians.items()},
            **{
                name: latest[name] or FALLBACK_TIMESTAMP
                for name in time_cols
                if name in null_counts
            },
        }
        return cls(fill_values, null_counts, total)

    def apply(self, df: DataFrame) -> DataFrame:
        """Fill nulls. Numeric columns are cast to double, since a median may be fractional."""
        df = df.withColumns(numbers(columns_of_kind(df, "number")))
        return df.withColumns(
            {
                name: F.coalesce(name, F.lit(fill_value).cast(df.schema[name].dataType))
                for name, fill_value in self.fills.items()
            }
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per imputed column, with its filled count and fill value."""
        rows = [
            (name, self.gaps[name], str(fill_value))
            for name, fill_value in self.fills.items()
            if fill_value is not None
        ]
        return create_local_dataframe(
            spark, rows, "column_name string, filled_count long, fill string"
        )


@dataclass(frozen=True)
class Limits:
    """Lower and upper clipping bounds for each column."""

    bounds: Mapping[str, Sequence[float | None]]

    @classmethod
    def at_quantiles(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        low: float = 0.01,
        high: float = 0.99,
    ) -> Self:
        """Compute winsorization bounds from each column's exact quantiles."""
        return cls(compute_exact_quantiles(df, numbers(columns), [low, high]))

    def apply(self, df: DataFrame) -> DataFrame:
        """Clip each column to its bounds."""
        return df.withColumns(
            {
                name: clip(as_number(name), *bounds)
                for name, bounds in self.bounds.items()
            }
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per column with its bounds and the count of unclipped values beyond each."""

        def build_aggregates(name: str, value: Column) -> dict[str, Column]:
            low, high = map(number_literal, self.bounds[name])
            return {
                "lower_limit": low,
                "upper_limit": high,
                "raised_count": F.count_if(value < low),
                "lowered_count": F.count_if(value > high),
            }

        return summarize_each(df, numbers(self.bounds), build_aggregates)


def filter_iqr_outliers(
    df: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep rows whose value is within the IQR fences, inclusive."""
    low, high = compute_iqr_fences(
        *compute_column_quantiles(df, column, 0.25, 0.75), multiplier
    )
    return df.filter(F.col(column).between(number_literal(low), number_literal(high)))


@dataclass(frozen=True)
class Scale:
    """The mean and standard deviation used to standardize a column."""

    mean: float | None
    deviation: float

    def apply(self, value: Column) -> Column:
        """Return the z-score, or 0 if the value is null or the scale was fitted on no values."""
        return F.coalesce(
            (value - number_literal(self.mean)) / self.deviation, F.lit(0.0)
        )


def fit_scales(df: DataFrame, series: Series) -> dict[Hashable, Scale]:
    """Fit each series' mean and population standard deviation. Constant series are only centred."""

    def build_aggregates(_: Hashable, value: Column) -> dict[str, Column]:
        has_variance = F.min(value) < F.max(value)
        return {
            "mean": F.when(has_variance, F.avg(value)).otherwise(F.min(value)),
            "deviation": F.when(has_variance, F.stddev_pop(value)).otherwise(1.0),
        }

    rows = summarize_each(df, series, build_aggregates).collect()
    return {name: Scale(mean, stddev) for name, mean, stddev in rows}


def standardize(df: DataFrame, series: Series) -> DataFrame:
    """Add a z-score column for each series, named after its key."""
    scales = fit_scales(df, series)
    return df.withColumns(
        {name: scales[name].apply(value) for name, value in series.items()}
    )
