"""Array expressions that scale to the large arrays produced by very long documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers, such as a running sum or maximum.

    Each step doubles the stride, since appending one result at a time would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(acc, lambda x, i: combine(x, _get_or_zero(acc, i - stride)))

    def scan(items: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(items) - 1, F.lit(1))).cast("int")
        )
        return F.aggregate(steps, items, scan_step)

    return bind(values, scan)


def elements(items: Column, start: Column, end: Column) -> Column:
    """Return the items in ``[start, end)``, avoiding the full array copy that ``slice`` makes."""
    subarray = F.transform(F.sequence(start, end - 1), lambda i: items[i])
    return F.when(end > start, subarray).otherwise(F.array())


def split_runs(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split the array into consecutive runs wherever ``is_boundary(item, next_item)`` is true."""

    def split(items: Column) -> Column:
        ends = F.filter(
            F.transform(items, lambda _, i: i + 1),
            lambda end: (end == F.size(items))
            | is_boundary(items[end - 1], F.get(items, end)),
        )
        return bind(
            ends, lambda ends: F.transform(ends, lambda _, n: get_run(items, ends, n))
        )

    def get_run(items: Column, ends: Column, n: Column) -> Column:
        return elements(items, _get_or_zero(ends, n - 1), ends[n])

    return bind(items, split)


def _get_or_zero(values: Column, index: Column) -> Column:
    return F.coalesce(F.get(values, index), F.lit(0))
