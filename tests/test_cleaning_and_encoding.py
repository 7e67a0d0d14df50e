from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.cleaning import Imputation, Limits, standardize
from riskloom.operators.columns import numbers, stack
from riskloom.operators.distributions import (
    Distributions,
    correlation_matrix,
    histograms,
)
from riskloom.operators.encoding import FeatureEncoder
from riskloom.sources.workspace import create_local_dataframe
from tests.support import assert_same_rows, to_tuples


def test_string_imputation_uses_mode_below_ten_percent_nulls_else_unknown(spark):
    rows = [
        (
            None if n < 1 else "ba"[n % 2] if n < 19 else "c",
            None if n < 2 else "a",
            n or None,
            None,
        )
        for n in range(20)
    ]
    df = create_local_dataframe(
        spark, rows, "few string, tenth string, number int, time timestamp_ntz"
    )
    imputation = Imputation.learn(df)
    assert to_tuples(imputation.apply(df))[0] == (
        "a",
        "Unknown",
        10.0,
        datetime(2023, 1, 1),
    )
    assert imputation.gaps == {"few": 1, "tenth": 2, "number": 1, "time": 20}


def test_imputation_is_noop_without_nulls(spark):
    df = create_local_dataframe(spark, [("a", 1.5)], "text string, number double")
    assert to_tuples(Imputation.learn(df).apply(df)) == [("a", 1.5)]


def test_quantile_limits_clip_and_count_outliers(spark):
    df = create_local_dataframe(
        spark, [[float(n)] for n in range(11)] + [[None]], "x double"
    )
    limits = Limits.at_quantiles(df, ["x"], 0.1, 0.75)
    assert [x for [x] in to_tuples(limits.apply(df))] == [
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7.5,
        7.5,
        7.5,
        None,
    ]
    assert to_tuples(limits.report(df)) == [("x", 1.0, 7.5, 1, 3)]


def test_constant_column_has_zero_variance_despite_rounding_error(spark):
    df = create_local_dataframe(
        spark, [(0.1, float(n)) for n in range(999)], "same double, other double"
    )
    scaled = standardize(df, numbers(["same", "other"])).toPandas()
    assert (scaled["same"] == 0).all()
    assert (scaled["other"].mean(), scaled["other"].std(ddof=0)) == pytest.approx(
        (0, 1)
    )
    assert Distributions.of(df, numbers(["same"])).describe().first()["std_value"] == 0
    correlations_df = correlation_matrix(df, df.columns).dropna()
    assert_same_rows(to_tuples(correlations_df), [("other", "other", 999, 1.0)])


def test_histograms_match_numpy(spark):
    pdf = pd.DataFrame(
        {"wide": np.random.default_rng(4).normal(size=500), "constant": 3.0}
    )
    unpivoted_df = stack(spark.createDataFrame(pdf), numbers(pdf.columns), "name")
    actual = histograms(unpivoted_df, "name", bins=7).toPandas().sort_values("bin_no")
    for name, bins in actual.groupby("name"):
        counts, edges = np.histogram(pdf[name], 7)
        assert bins["value_count"].tolist() == counts.tolist()
        assert bins["bin_start"].tolist() == pytest.approx(edges[:-1])


def test_reloaded_encoder_imputes_scales_and_zeroes_unseen_categories(spark, tmp_path):
    schema = "id int, x double, flat int, colour string, only string, blank string"
    train_rows = [
        (1, 1.0, 5, "red", "a", None),
        (2, 3.0, 5, "", "a", None),
        (3, None, 5, "red", "a", None),
    ]
    slot_columns = {name: f"{name}_slot" for name in ("colour", "blank", "only")}
    FeatureEncoder.fit(
        create_local_dataframe(spark, train_rows, schema), ["x", "flat"], slot_columns
    ).save(str(tmp_path))
    encoder = FeatureEncoder.load(spark, str(tmp_path))

    feature_names = [name for _, name, _ in sorted(to_tuples(encoder.feature_names()))]
    assert feature_names == ["x", "flat", "colour_", "colour_red", "only_a"]
    new_rows = [
        (4, None, 5, None, None, None),
        (5, 3.0, 7, "Red", "b", "new"),
        (6, 2.0, 5, "", "a", None),
    ]
    vectors_df = encoder.with_vectors(
        encoder.encode(create_local_dataframe(spark, new_rows, schema), ["id"])
    )
    actual = [row["features"].toArray() for row in vectors_df.orderBy("id").collect()]
    np.testing.assert_allclose(
        actual, [[0, 0, 0, 1, 1], [1.5**0.5, 2, 0, 0, 0], [0, 0, 1, 0, 1]]
    )
