"""Choosing, checking and reshaping the columns of a table."""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from riskloom.functions.numeric import as_number
from riskloom.schema import CUSTOMER, PAYMENT_TIME

# A fixed set of expressions over one table, each under a key: a name, or a tuple of labels.
Series = Mapping[Hashable, Column]
Statistics = Callable[[Hashable, Column], Mapping[str, Column]]

_KINDS = {
    "text": (StringType,),
    "number": (NumericType,),
    "time": (TimestampNTZType, TimestampType, DateType),
}

# Name fragments that reveal a column's role. A later group counts only if no earlier one fits,
# which keeps "transaction_id" from being taken for the customer.
_ROLE_HINTS = {
    "customer": [("cust", "client"), ("id",)],
    "time": [("date", "time")],
    "amount": [("amount", "value", "price", "total", "amt")],
}


@dataclass(frozen=True)
class ColumnRoles:
    """Which columns of a transaction table say who paid, when and how much; None if absent."""

    customer: str
    time: str | None
    amount: str | None


PAYMENT_ROLES = ColumnRoles(CUSTOMER, PAYMENT_TIME, "amount")


def detect_roles(
    columns: Sequence[str], optional: Sequence[str] = (), **known: str
) -> ColumnRoles:
    """Give each role that is not ``known`` to the first column whose name hints at it.

    It is an error if no column does, unless the role is ``optional``.
    """

    def guess(role: str) -> str | None:
        for hints in _ROLE_HINTS[role]:
            for name in columns:
                if any(hint in name.lower() for hint in hints):
                    return name
        if role in optional:
            return None
        raise ValueError(f"No column looks like the {role}: {', '.join(columns)}")

    return ColumnRoles(**{role: known.get(role) or guess(role) for role in _ROLE_HINTS})


def column_kind(data_type: DataType) -> str:
    """'text', 'number', 'time' or 'other', by stored type."""
    return next(
        (kind for kind, types in _KINDS.items() if isinstance(data_type, types)),
        "other",
    )


def columns_of_kind(
    rows: DataFrame, kind: str, exclude: Sequence[str] = ()
) -> list[str]:
    """Names of the table's text, number or time columns, in table order."""
    return [
        field.name
        for field in rows.schema
        if column_kind(field.dataType) == kind and field.name not in exclude
    ]


def require_columns(rows: DataFrame, required: Iterable[str]) -> None:
    """Refuse a table that lacks any of the columns."""
    absent = [name for name in required if name not in rows.columns]
    if absent:
        raise ValueError(
            f"The table lacks {', '.join(absent)}; it has {', '.join(rows.columns)}"
        )


def require_rows(rows: DataFrame, minimum: int) -> None:
    """Refuse a table with too few rows, reading no more of it than it takes to tell."""
    found = len(rows.select().take(minimum))
    if found < minimum:
        raise ValueError(
            f"The table has {found} rows, but at least {minimum} are needed"
        )


def numbers(names: Iterable[str]) -> dict[str, Column]:
    """The named columns as a series of doubles."""
    return {name: as_number(name) for name in names}


def numbers_by_group(
    names: Sequence[str], group: str, values: Iterable[Hashable]
) -> dict[tuple, Column]:
    """One series per (group value, column), null on the rows of other groups."""
    return {
        (value, name): F.when(F.col(group) == value, as_number(name))
        for value in values
        for name in names
    }


def stack(
    rows: DataFrame, series: Series, name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per input row and series: the ``keep`` columns, the series' name and ``value``."""
    wide = rows.select(*keep, *(column.alias(key) for key, column in series.items()))
    return wide.unpivot(list(keep), list(series), name, "value")


def summary_structs(
    series: Series, statistics: Statistics, key_names: Sequence[str] = ("column_name",)
) -> Column:
    """Aggregate: an array with one struct per series, the lines of a report.

    ``statistics(key, column)`` names the aggregates; ``key_names`` names the parts of the key.
    """
    lines = []
    for key, column in series.items():
        labels = map(F.lit, key if isinstance(key, tuple) else (key,))
        fields = {**dict(zip(key_names, labels)), **statistics(key, column)}
        lines.append(F.struct(*aliased(fields)))
    return F.array(lines)


def summarize(rows: DataFrame, lines: Column) -> DataFrame:
    """The ``summary_lines`` as rows, from a single pass and even if the table is empty."""
    return rows.agg(lines.alias("lines")).select(F.inline("lines"))


def summarize_each(
    rows: DataFrame,
    series: Series,
    statistics: Statistics,
    key_names: Sequence[str] = ("column_name",),
) -> DataFrame:
    """``summarize`` for series that are expressions; each is computed once per row."""
    names = {key: f"_{index}" for index, key in enumerate(series)}
    projected = rows.select(
        [column.alias(names[key]) for key, column in series.items()]
    )
    named = {key: F.col(name) for key, name in names.items()}
    return summarize(projected, summary_structs(named, statistics, key_names))


def aliased(columns: Mapping[str, Column]) -> list[Column]:
    """Each column under the name of its key."""
    return [column.alias(name) for name, column in columns.items()]


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """An aggregate over a whole table, as a scalar subquery that any row can use."""
    return rows.agg(aggregate).scalar()
