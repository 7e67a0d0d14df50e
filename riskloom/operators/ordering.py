"""Skew-resistant ranks and running sums over groups of any size.

A plain window sends each group to one task. Here the rows are range-partitioned and sorted, and
windows run on each slice (the rows of one group within one range partition). Only groups that span
a partition boundary need carry-over values. There are at most two such slices per partition, so
the carry-over table does not grow with the data and is broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.columns import aliased
from riskloom.session import get_shuffle_partitions
from riskloom.sources.workspace import materialize

_MERGE_TASKS = 64
_ROW_NUMBER_BITS = 33

_GROUP_RANGE_KEYS = ["_group", "_range"]


@dataclass(frozen=True)
class SortedRows:
    """Rows in a fixed order within each ``by`` group, spread evenly over range partitions."""

    frame: DataFrame
    by: tuple[str, ...]
    is_placed: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
    ) -> Self:
        """Range-partition and sort the rows.

        Tied rows share a partition, so pre-aggregate frequent sort keys to avoid skew.
        """
        sort_keys = [*by, *order_by]
        helper_cols = {
            # A struct is a valid join key even with no grouping columns or with null values.
            "_group": F.struct(F.lit(True), *by),
            "_range": F.spark_partition_id(),
            "_place": F.monotonically_increasing_id(),
        }
        sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        # Range boundaries are resampled on every evaluation, so materialize before reuse.
        return cls(materialize(sorted_df.withColumns(helper_cols)), tuple(by))

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal helper columns."""
        return self.frame.drop(*_GROUP_RANGE_KEYS, "_place")

    def with_running_sums(self, **exprs: Column | str) -> Self:
        """Add each expression's running sum as ``<name>`` and group total as ``<name>_total``."""
        slice_window = Window.partitionBy(_GROUP_RANGE_KEYS)
        group_window = Window.partitionBy("_group")
        running_window = slice_window.orderBy("_place").rowsBetween(
            Window.unboundedPreceding, 0
        )
        preceding_slices = group_window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_aggs, columns = {}, {}
        for name, expr in exprs.items():
            total_col, subtotal = f"{name}_total", F.sum(expr)
            carry_aggs[name] = F.sum(subtotal).over(preceding_slices)
            carry_aggs[total_col] = F.sum(subtotal).over(group_window)
            columns[name] = subtotal.over(running_window) + F.zeroifnull(
                f"_carried.{name}"
            )
            columns[total_col] = F.coalesce(
                f"_carried.{total_col}", subtotal.over(slice_window)
            )
        return self._with_windows(carry_aggs, columns)

    def with_neighbours(self, *col_names: str) -> Self:
        """Add lag and lead values as ``previous_<name>`` and ``next_<name>``.

        The input columns must be non-null. The added columns are null at group boundaries.
        """
        slice_window = Window.partitionBy(_GROUP_RANGE_KEYS).orderBy("_place")
        group_window = Window.partitionBy("_group").orderBy("_range")
        directions = {"previous": (F.lag, F.max_by), "next": (F.lead, F.min_by)}
        carry_aggs, columns = {}, {}
        for direction, (shift_fn, boundary_fn) in directions.items():
            for name in col_names:
                output_col = f"{direction}_{name}"
                carry_aggs[output_col] = shift_fn(boundary_fn(name, "_place")).over(
                    group_window
                )
                columns[output_col] = F.coalesce(
                    shift_fn(name).over(slice_window), f"_carried.{output_col}"
                )
        return self._with_windows(carry_aggs, columns)

    def _with_windows(
        self, carry_aggs: Mapping[str, Column], columns: Mapping[str, Column]
    ) -> Self:
        """Add ``columns``, which can read the per-slice ``carry_aggs`` from ``_carried``."""
        spans_partitions = F.count("*").over(Window.partitionBy("_group")) > 1
        carry_df = (
            self.frame.groupBy(_GROUP_RANGE_KEYS)
            .agg(
                F.when(spans_partitions, F.struct(*aliased(carry_aggs))).alias(
                    "_carried"
                )
            )
            .filter(F.col("_carried").isNotNull())
        )
        joined_df = self._one_range_per_task().join(
            F.broadcast(carry_df), _GROUP_RANGE_KEYS, "left"
        )
        result_df = joined_df.withColumns(dict(columns)).drop("_carried")
        return replace(self, frame=result_df, is_placed=True)

    def _one_range_per_task(self) -> DataFrame:
        """Repartition by range ID, unless already done.

        A window's default hash partitioning would give some tasks several ranges and others none.
        """
        if self.is_placed:
            return self.frame
        return self.frame.repartitionById(
            get_shuffle_partitions(self.frame.sparkSession), "_range"
        )


def rank_all(
    rows: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global one-based row number in the given sort order.

    Row IDs are already consecutive within a partition, so a per-partition offset replaces a
    global window.
    """
    sorted_rows = SortedRows.of(rows, order_by)
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("_group").orderBy("_range")
    )
    offsets = sorted_rows.frame.groupBy(_GROUP_RANGE_KEYS).agg(
        (running_count - F.max("_place")).alias("_offset")
    )
    rank = F.col("_place") + F.col("_offset")
    return sorted_rows.frame.join(F.broadcast(offsets), _GROUP_RANGE_KEYS).select(
        *rows.columns, rank.alias(rank_col)
    )


def top_rows(
    rows: DataFrame, order_by: Sequence[Column | str], count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows, with a one-based rank as the first column.

    Each partition keeps only its local top rows, which are merged in two stages, so the ranking
    window processes at most ``count`` rows.
    """
    local_index = F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS
    local_top_df = rows.sortWithinPartitions(*order_by).filter(local_index < count)
    top_df = local_top_df.repartition(_MERGE_TASKS).orderBy(*order_by).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
