import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from riskloom.functions import numeric, parsing, temporal
from riskloom.sources.workspace import create_local_dataframe
from tests.support import to_tuples


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="double"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [result for [result] in to_tuples(df.select(column_fn(F.col("x"))))]

    return evaluate


def test_round_half_even_matches_numpy(apply):
    values = [0.125, 0.375, 1.015, 2.675, -0.125, -0.001, 1e18]
    assert apply(numeric.round_half_even, values) == np.round(values, 2).tolist()


def test_clip_preserves_nulls_and_supports_one_sided_bounds(apply):
    values = [-5.0, 0.5, 5.0, None]
    assert apply(lambda x: numeric.clip(x, 0, 1), values) == [0.0, 0.5, 1.0, None]
    assert apply(lambda x: numeric.clip(x, high=1), values) == [-5.0, 0.5, 1.0, None]


def test_undefined_arithmetic_returns_null_or_default(apply):
    assert apply(numeric.log_scale, [-2.0, -1.0, 0.0, math.nan]) == [
        None,
        None,
        0.0,
        None,
    ]
    ratios = apply(lambda x: numeric.safe_ratio(F.lit(1), x), [2.0, 0.0, -1.0, None])
    assert ratios == [0.5, 0.0, 0.0, 0.0]
    assert apply(lambda x: numeric.indicator(x > 0), [1.0, 0.0, None]) == [1, 0, 0]
    assert apply(numeric.sigmoid, [-1e308, 0.0, 1e308]) == [0.0, 0.5, 1.0]


def test_p_value_approximates_exact_normal_tail(apply):
    z_scores = np.linspace(-1, 8, 91).tolist()
    expected = [min(1.0, math.erfc(z / math.sqrt(2))) for z in z_scores]
    assert apply(numeric.two_sided_p_value, z_scores) == pytest.approx(
        expected, abs=2e-7
    )


def test_elapsed_days_counts_full_days_across_dst_transition(apply):
    end = datetime(2025, 3, 10, 2, 45)
    starts = [
        datetime(2025, 3, *parts)
        for parts in [(9, 23), (9, 2, 30), (9, 2, 46), (10, 4), (8, 2, 45)]
    ]
    days = apply(
        lambda x: temporal.elapsed_days(x, temporal.time_literal(end)),
        starts,
        "timestamp_ntz",
    )
    assert days == [(end - start).days for start in starts] == [0, 1, 0, -1, 2]


def test_parse_number_accepts_only_valid_formats(apply):
    valid_cases = {" 12 ": 12.0, "+1.5": 1.5, "-2E3": -2000.0, "007": 7.0}
    invalid_inputs = [
        "",
        "-",
        "1,250.00",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1",
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    expected = [*valid_cases.values(), *[None] * len(invalid_inputs)]
    assert (
        apply(parsing.parse_number, [*valid_cases, *invalid_inputs], "string")
        == expected
    )


def test_parse_integer_returns_null_for_overflow_and_non_integers(apply):
    texts = [" +7 ", "-2147483648", "2147483648", "1.0", "1e2"]
    parsed = apply(lambda x: parsing.parse_integer(x, "int"), texts, "string")
    assert parsed == [7, -(2**31), None, None, None]


def test_parse_timestamp_normalizes_to_utc(apply):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2025-03-09 02:30:00 ": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T00:00:00Z": datetime(2025, 1, 1),
        "2025-01-01T00:00:00+18:00": datetime(2024, 12, 31, 6),
        "2025-01-01 00:00:00-00:30": datetime(2025, 1, 1, 0, 30),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid_inputs = [
        "2025-02-29",
        "0000-01-01",
        "2025-1-1",
        "2025-01-01Z",
        "2025-01-01 24:00:00",
        "2025-01-01 12:00",
        "2025-01-01 12:00:60",
        "2025-01-01 12:00:00.5",
        "2025-01-01 12:00:00+18:01",
        "01.01.2025",
        None,
    ]
    expected = [*valid_cases.values(), *[None] * len(invalid_inputs)]
    assert (
        apply(parsing.parse_timestamp, [*valid_cases, *invalid_inputs], "string")
        == expected
    )


def test_strict_parse_timestamp_raises_only_on_malformed_input(apply):
    def parse_strict(text):
        return parsing.parse_timestamp(text, strict=True)

    assert apply(parse_strict, ["2025-01-01", None], "string") == [
        datetime(2025, 1, 1),
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="Unreadable time: soon"):
        apply(parse_strict, ["soon"], "string")
