"""Parse numbers and timestamps from strings.

Spark's casts are too permissive for a payment feed ("NaN", "1d", "2025", "12:30"), so each
parser validates the format first. Malformed input yields null.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from riskloom.functions.numeric import to_column

DECIMAL_NUMBER = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
JSON_NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_INTEGER = r"[+-]?\d+"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ZONE_OFFSET = r"[+-]((0\d|1[0-7]):[0-5]\d|18:00)"
_DATETIME_LENGTH = len("YYYY-MM-DD HH:MM:SS")

UTC_TIME = rf"{_DATE}{_TIME_OF_DAY}Z?"
DATE_OR_ZONED_TIME = rf"{_DATE}({_TIME_OF_DAY}(Z|{_ZONE_OFFSET})?)?"


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string, not just a substring or one line, matches the pattern."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_finite_double(text: Column, pattern: str) -> Column:
    """Parse the string as a double if it fully matches the pattern and does not overflow."""
    number = text.try_cast("double")
    return F.when(
        full_match(text, pattern) & (F.abs(number) <= sys.float_info.max), number
    )


def parse_number(text: Column | str) -> Column:
    """Parse a number with an optional sign, fraction and exponent, ignoring surrounding spaces."""
    return parse_finite_double(F.trim(text), DECIMAL_NUMBER)


def parse_integer(text: Column | str, data_type: DataType | str = "long") -> Column:
    """Parse an optionally signed integer that fits ``data_type``, ignoring surrounding spaces."""
    text = F.trim(text)
    return F.when(full_match(text, _INTEGER), text.try_cast(data_type))


def parse_timestamp(
    text: Column | str, pattern: str = DATE_OR_ZONED_TIME, *, strict: bool = False
) -> Column:
    """Parse an ISO date or datetime as a UTC ``timestamp_ntz``, assuming UTC if it has no offset.

    With ``strict``, malformed non-null input fails the job instead of yielding null.
    """
    text = F.trim(text)
    local_time = F.substring(text, 1, _DATETIME_LENGTH).try_cast("timestamp_ntz")
    zone = F.substr(text, F.lit(_DATETIME_LENGTH + 1))
    offset = F.when(F.length(zone) > 1, zone).otherwise("+00:00")
    utc = F.when(
        full_match(text, pattern),
        local_time - offset.try_cast("interval hour to minute"),
    )
    if not strict:
        return utc
    parse_error = F.raise_error(F.concat(F.lit("Unreadable time: "), text))
    return F.when(text.isNotNull() & utc.isNull(), parse_error).otherwise(utc)
