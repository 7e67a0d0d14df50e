import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators.columns import numbers
from riskloom.operators.ordering import SortedRows, rank_all, top_rows
from riskloom.operators.quantiles import (
    compute_exact_quantiles,
    compute_grouped_quantiles,
    compute_column_quantiles,
)
from riskloom.sources.workspace import create_local_dataframe
from tests.support import assert_same_rows, to_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

PROBABILITIES = [0.0, 0.01, 0.25, 0.5, 0.6, 0.99, 1.0]


@pytest.fixture
def skewed(spark):
    """Return skewed data: a hot key with half the rows, a null key and many small groups."""
    group_key = F.when(F.col("id") % 2 == 0, -1).when(
        F.col("id") % 5 != 0, F.col("id") % 301
    )
    return spark.range(2000).select(
        group_key.alias("g"), "id", (F.hash("id") % 7).alias("x")
    )


def test_range_partitioned_windows_match_native_windows(skewed):
    sorted_rows = (
        SortedRows.of(skewed, [F.desc("x"), "id"], ["g"])
        .with_neighbours("id")
        .with_running_sums(running="x")
    )
    group_window = Window.partitionBy("g")
    ordered_window = group_window.orderBy(F.desc("x"), "id")
    exprs = [F.lag("id"), F.lead("id"), F.sum("x")]
    expected_df = skewed.select(
        "*", *(c.over(ordered_window) for c in exprs), F.sum("x").over(group_window)
    )
    assert_same_rows(to_tuples(sorted_rows.rows), to_tuples(expected_df))


def test_running_sum_spreads_hot_key_across_partitions(skewed):
    running_sums_df = (
        SortedRows.of(skewed, ["id"], ["g"]).with_running_sums(running="x").rows
    )
    partition_ids = running_sums_df.withColumn(
        "task", F.spark_partition_id()
    ).toPandas()["task"]
    assert (
        partition_ids.nunique() == 8
        and partition_ids.value_counts(normalize=True).max() < 0.2
    )


def test_ranks_follow_global_sort_order(skewed):
    sort_cols = [F.desc_nulls_last("g"), "id"]
    expected = [
        (rank, row.id)
        for rank, row in enumerate(skewed.orderBy(*sort_cols).collect(), 1)
    ]
    assert (
        sorted(to_tuples(rank_all(skewed, sort_cols, "place").select("place", "id")))
        == expected
    )
    assert (
        to_tuples(top_rows(skewed, sort_cols, 3, "place").select("place", "id"))
        == expected[:3]
    )


def test_quantiles_are_within_one_ulp_on_pathological_distributions(spark):
    rng, size = np.random.default_rng(3), 20_000
    pdf = pd.DataFrame(
        {
            "long_tails": rng.standard_cauchy(size),
            "crowded": 1e12 + rng.random(size),
            "adjacent_doubles": 1 + np.finfo(float).eps * rng.integers(0, 50, size),
            "all_magnitudes": rng.choice([-1, 1], size)
            * 10 ** rng.uniform(-320, 300, size),
            "mostly_zero": np.where(
                rng.random(size) < 0.7, -0.0, rng.normal(size=size)
            ),
            "with_gaps": np.where(
                rng.random(size) < 0.5, np.nan, rng.integers(0, 9, size)
            ),
        }
    )
    actual = compute_exact_quantiles(
        spark.createDataFrame(pdf), numbers(pdf.columns), PROBABILITIES
    )
    for name, values in pdf.items():
        sorted_values = sorted(values.dropna())
        for probability, quantile in zip(PROBABILITIES, actual[name], strict=True):
            rank = Fraction(str(probability)) * (len(sorted_values) - 1)
            low, high = (
                Fraction(sorted_values[round_fn(rank)])
                for round_fn in (math.floor, math.ceil)
            )
            error = Fraction(quantile) - (low + (high - low) * (rank % 1))
            assert abs(error) <= math.ulp(max(abs(low), abs(high)))


def test_quantiles_handle_small_inputs(spark):
    def compute_quantiles(values, *probabilities):
        return compute_column_quantiles(
            create_local_dataframe(spark, [[v] for v in values], "x double"),
            "x",
            *probabilities,
        )

    assert (
        compute_quantiles([], 0.5) == compute_quantiles([None, math.nan], 0.5) == [None]
    )
    assert compute_quantiles([7.0], 0.01, 0.99) == [7.0, 7.0]
    assert compute_quantiles([1.0, 2.0, 3.0, 4.0], 0.5) == [2.5]
    assert compute_quantiles([-math.inf, 1.0, math.inf], 0.0, 0.5, 1.0) == [
        -math.inf,
        1.0,
        math.inf,
    ]
    # 0.07 * 100 is slightly above 7 in floating point, but the rank must be exactly 7.
    assert compute_quantiles([float(value) for value in range(101)], 0.07) == [7.0]


def test_grouped_quantiles_match_pandas(skewed):
    df = skewed.where(F.isnotnull("g")).withColumn(
        "x", F.nullif(F.hash("id") % 500, F.lit(3))
    )
    expected_pdf = (
        df.toPandas().groupby("g")["x"].quantile([0.1, 0.5]).unstack().dropna()
    )
    actual_df = compute_grouped_quantiles(df, ["g"], "x", low=0.1, median=0.5)
    assert_same_rows(to_tuples(actual_df), expected_pdf.itertuples())
