"""Time arithmetic on UTC ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import indicator, to_column


def time_literal(value: datetime | date | str | None) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` alone would apply the system time zone."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count the 24-hour periods (not calendar days) from ``start`` to ``end``, rounding down."""
    interval = to_column(end) - to_column(start)
    truncated_days = F.date_part(F.lit("DAY"), interval)
    return (
        truncated_days - indicator(interval < F.make_dt_interval(truncated_days))
    ).cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    interval = to_column(end) - to_column(start)
    return interval.cast("interval second").cast("decimal(24, 6)").cast("double")


def calendar_columns(
    timestamp: Column | str, prefix: str = "transaction"
) -> dict[str, Column]:
    """Return the date, hour, day, month, year and weekday (Monday is 0), keyed by column name."""
    date_col = to_column(timestamp).cast("date")
    return {
        f"{prefix}_date": date_col,
        f"{prefix}_hour": F.hour(timestamp),
        f"{prefix}_day": F.dayofmonth(date_col),
        f"{prefix}_month": F.month(date_col),
        f"{prefix}_year": F.year(date_col),
        f"{prefix}_day_of_week": F.weekday(date_col),
    }
