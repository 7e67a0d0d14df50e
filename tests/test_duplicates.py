"""Tests that duplicate detection requires all columns to match while shuffling only digests."""

import math
import re
from datetime import UTC, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from riskloom.operators.profiling import duplicate_count
from riskloom.plans import exploration
from riskloom.sources.workspace import create_local_dataframe
from tests.support import get_physical_plan, to_tuples

# Synthetic strings that resemble nulls, length prefixes, delimiters or each other.
TEXTS = [
    None,
    "",
    "-1",
    "null",
    ",",
    ",,",
    "0,",
    "1,a",
    "a",
    "a,a",
    "A",
    "a ",
    "\xe9",
    "e\u0301",
]
NOON = datetime(2025, 1, 6, 12)
# DST ends in the session time zone, so the same local time occurs again an hour later.
DST_AMBIGUOUS_TIME = datetime(2024, 11, 3, 5, 30, tzinfo=UTC)


@pytest.mark.parametrize(
    "kind, values, different",
    [
        ("string", TEXTS, len(TEXTS)),
        ("bigint", [None, -1, 1, 11, 2**53, 2**53 + 1], 6),
        (
            "double",
            [None, 0.0, -0.0, 0.3, 0.1 + 0.2, 5e-324, math.inf, math.nan, -math.nan],
            7,
        ),
        ("float", [None, 0.0, -0.0, 0.1], 3),
        ("timestamp_ntz", [None, NOON, NOON + timedelta(microseconds=1)], 3),
        (
            "timestamp",
            [None, DST_AMBIGUOUS_TIME, DST_AMBIGUOUS_TIME + timedelta(hours=1)],
            3,
        ),
        ("array<string>", [None, [], [None], ["null"], ["a", "b"], ["a, b"]], 6),
    ],
)
def test_duplicate_count_handles_near_identical_values(spark, kind, values, different):
    pairs = 2 * list(product(values, repeat=2))
    df = create_local_dataframe(spark, pairs, f"a {kind}, b {kind}")
    assert to_tuples(duplicate_count(df)) == [(len(pairs), len(pairs) - different**2)]


def test_strings_are_compared_by_bytes_or_collation(spark):
    # Synthetic values; the first two are invalid UTF-8.
    binary_df = create_local_dataframe(
        spark, [(b"\xfe",), (b"\xff",), (b"a",), (b"A",)], "bytes binary"
    )
    text_df = binary_df.select(F.col("bytes").cast("string").alias("text"))
    assert to_tuples(duplicate_count(text_df)) == [(4, 0)]
    case_insensitive_df = text_df.offset(2).select(
        F.collate("text", "UTF8_LCASE").alias("text")
    )
    assert to_tuples(duplicate_count(case_insensitive_df)) == [(2, 1)]


def test_duplicate_count_handles_empty_input(spark):
    assert to_tuples(
        duplicate_count(create_local_dataframe(spark, [], "a string"))
    ) == [(0, 0)]


def test_shuffles_only_digest_and_count(spark, small_dir):
    plan = get_physical_plan(exploration.duplicate_count(spark, small_dir))
    assert set(re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)) == {"2"}
    assert plan.count("ReadSchema") == 2 and "Broadcast" not in plan
