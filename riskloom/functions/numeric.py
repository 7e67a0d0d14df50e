"""Numeric column expressions that represent missing values as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun, formula 7.1.26: approximates erfc to within 1.5e-7.
_ERFC_SLOPE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)

_DOUBLE_BITS = 53


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_number(value: Column | str) -> Column:
    """Cast the value to double, replacing NaN with null."""
    return F.nanvl(to_column(value).cast("double"), F.lit(None))


def number_literal(value: float | None) -> Column:
    """Return a literal of type double, even when the value is None."""
    return F.lit(value).cast("double")


def round_half_even(value: Column | str, digits: int = 2) -> Column:
    """Scale, round the resulting double half to even, and scale back, as NumPy and pandas do.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on values like 1.015.
    """
    scale = 10.0**digits
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(to_column(value) * scale) / scale + 0.0


def safe_ratio(
    numerator: Column | str, denominator: Column | str, default: float | None = 0.0
) -> Column:
    """Return the ratio if the denominator is positive, otherwise ``default``."""
    denominator = to_column(denominator)
    return F.when(denominator > 0, to_column(numerator) / denominator).otherwise(
        default
    )


def sum_or_zero(value: Column | str) -> Column:
    """Return a sum aggregate that yields 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def clip(
    value: Column | str, low: float | None = None, high: float | None = None
) -> Column:
    """Clip the value to the given bounds, preserving nulls."""
    value = to_column(value)
    clipped = F.least(F.greatest(value, number_literal(low)), number_literal(high))
    return F.when(value.isNotNull(), clipped)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def log_scale(value: Column | str) -> Column:
    """Return ln(1 + value), or null for values <= -1, where it is undefined."""
    return F.log1p(as_number(value))


def signed_log1p(value: Column | str) -> Column:
    """Return sign(value) * ln(1 + |value|), which also handles negative values such as refunds."""
    return F.signum(as_number(value)) * F.log1p(F.abs(as_number(value)))


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function, saturating at exactly 0 and 1 instead of overflowing."""
    return 1.0 / (1.0 + F.exp(-margin))


def two_sided_p_value(z: Column | str) -> Column:
    """Return twice the standard normal upper-tail probability of ``z``, capped at 1."""
    x = to_column(z) / math.sqrt(2.0)
    t = 1.0 / (1.0 + _ERFC_SLOPE * x)
    polynomial = F.lit(0.0)
    for coefficient in reversed(_ERFC_COEFFICIENTS):
        polynomial = (polynomial + coefficient) * t
    return F.when(x <= 0, 1.0).otherwise(polynomial * F.exp(-x * x))


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Return a pseudo-random number in (0, 1] that depends only on the key and the seed.

    Unlike ``rand``, the result is independent of row order, partitioning and task retries.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _DOUBLE_BITS)
    return (bits + 1) / 2.0**_DOUBLE_BITS
