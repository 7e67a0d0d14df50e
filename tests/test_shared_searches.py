import numpy as np
import pandas as pd
import pytest
from riskloom.learning.scoring import score
from riskloom.plans.training import train_select_register
from tests.support import to_tuples


@pytest.fixture(scope="module")
def profiles() -> pd.DataFrame:
    """Return synthetic customers with low-cardinality features, so each value gets its own bin."""
    rng, size = np.random.default_rng(4), 1500
    pdf = pd.DataFrame(rng.integers(0, 12, (size, 5)), columns=list("abcde"))
    risk = pdf["a"] + pdf["b"] - pdf["e"] / 2 + 2 * rng.logistic(size=size)
    return pdf.assign(
        customer_id=[f"CU-{n}" for n in range(size)], is_high_risk=(risk > 11) * 1
    )


def collect_probabilities(model, df) -> dict[str, float]:
    return dict(to_tuples(score(model, df).select("customer_id", "risk_probability")))


def test_training_runs_fewer_spark_jobs_than_total_boosted_trees(
    spark, profiles, tmp_path
):
    profiles.to_parquet(tmp_path / "training_profiles.parquet")
    learning_rates = [0.05, 0.1, 0.15, 0.2, 0.25, 0.3]
    num_trees = 10
    num_folds = 3
    grids = {
        "sampled_boosting": {
            "trees": [num_trees],
            "max_depth": [1],
            "learning_rate": learning_rates,
        }
    }
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "shared search")
    try:
        runs_df = train_select_register(
            spark, str(tmp_path), grids=grids, random_spaces={}
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids = sc.statusTracker().getJobIdsForGroup("shared search")
    assert num_trees < len(job_ids) < len(learning_rates) * num_trees * num_folds
    assert [run.roc_auc > 0.7 for run in runs_df.collect()] == [True, True]
