from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import splits
from riskloom.plans import training
from riskloom.sources.workspace import create_local_dataframe
from tests.support import read_json, to_tuples


def customers(spark, num_negatives, num_positives):
    labels = [0] * num_negatives + [1] * num_positives + [None]
    rows = [(f"CU-{index}", label) for index, label in enumerate(labels)]
    return create_local_dataframe(spark, rows, "customer_id string, is_high_risk int")


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ((80, 20), (16, 4)),
        ((7, 4), (2, 1)),
        ((2, 9), (1, 2)),
        ((1, 0), (1, 0)),
        ((0, 0), (0, 0)),
    ],
)
def test_allocates_holdout_sizes_by_largest_remainder(sizes, quotas):
    assert splits.allocate_holdout_sizes(
        dict(enumerate(sizes)), Fraction(1, 5)
    ) == dict(enumerate(quotas))


@pytest.mark.parametrize("zeros, ones", [(4001, 997), (7, 1), (6, 0)])
def test_holdout_and_folds_have_exact_sizes(spark, zeros, ones):
    split_pdf = splits.assign_stratified_splits(
        customers(spark, zeros, ones), folds=3
    ).toPandas()
    holdout_sizes = splits.allocate_holdout_sizes({0: zeros, 1: ones}, Fraction(1, 5))
    assert len(split_pdf) == zeros + ones
    assert (split_pdf["fold"].isna() == (split_pdf["data_split"] == "test")).all()
    for label, class_pdf in split_pdf.groupby("is_high_risk"):
        assert (class_pdf["data_split"] == "test").sum() == holdout_sizes[label]
        fold_sizes = [(class_pdf["fold"] == fold).sum() for fold in range(3)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = customers(spark, 400, 100)
    baseline = set(to_tuples(splits.assign_stratified_splits(df)))
    assert (
        set(
            to_tuples(
                splits.assign_stratified_splits(
                    df.orderBy(F.desc("customer_id")).repartition(5)
                )
            )
        )
        == baseline
    )
    assert set(to_tuples(splits.assign_stratified_splits(df, seed=7))) != baseline
    holdout_ids = [
        int(key[3:])
        for key, label, split, _ in baseline
        if split == "test" and label == 0
    ]
    assert 160 < sum(holdout_ids) / len(holdout_ids) < 240


def test_split_rejects_missing_label_column(spark):
    with pytest.raises(ValueError, match="lacks is_high_risk"):
        splits.assign_stratified_splits(customers(spark, 2, 2).drop("is_high_risk"))


def test_single_class_has_unit_weight():
    assert splits.compute_class_weights([6, 2]) == [8 / 12, 2.0]
    assert splits.compute_class_weights([5, 0])[0] == 1.0


def test_split_job_report_matches_output(spark, odd_dir, tmp_path):
    split_pdf = training.stratified_split(spark, odd_dir, str(tmp_path)).toPandas()
    counts = pd.crosstab(split_pdf["data_split"], split_pdf["is_high_risk"])
    assert counts.loc["test"].sum() == -(-len(split_pdf) // 5)
    records = read_json(tmp_path / "reports/splits")
    report = {record.pop("data_split"): list(record.values()) for record in records}
    assert report == {
        split: [negatives + positives, negatives, positives, 12]
        for split, negatives, positives in counts.itertuples()
    }


def test_folds_job_distributes_each_class_evenly(spark, odd_dir):
    folds_pdf = training.stratified_folds(spark, odd_dir).toPandas()
    sizes = pd.crosstab(folds_pdf["fold"], folds_pdf["is_high_risk"])
    assert list(sizes.index) == [0, 1, 2, 3, 4] and sizes.sum().sum() == len(folds_pdf)
    assert (sizes.max() - sizes.min() <= 1).all()
