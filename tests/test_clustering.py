import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.learning import kmeans, segmentation
from riskloom.learning.kmeans import Points, best_clusterings, run_lloyd
from riskloom.learning.silhouette import silhouettes
from riskloom.operators.columns import numbers
from riskloom.plans import customers, segments
from riskloom.sources.tables import read_table
from tests.support import cluster_means, standardize_log_rfm, nearest_centre

FEATURE_COLUMNS = ["x", "y", "z"]


def make_points(spark, values, **extra_columns) -> Points:
    pdf = pd.DataFrame(values, columns=FEATURE_COLUMNS).assign(
        key=range(len(values)), **extra_columns
    )
    return Points.standardized(
        spark.createDataFrame(pdf), "key", numbers(FEATURE_COLUMNS)
    )


def collect_assignments(points: Points, clustering) -> pd.DataFrame:
    assignments_df = points.rows.withColumn(
        "cluster", clustering.assign(points.coordinates)
    )
    return assignments_df.toPandas().sort_values("key", ignore_index=True)


def brute_force_silhouettes(points: np.ndarray, labels: np.ndarray) -> pd.Series:
    scores = []
    for point, label in zip(points, labels):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        n_other_members = (labels == label).sum() - 1
        b = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        a = distances[labels == label].sum() / max(n_other_members, 1)
        scores.append((b - a) / max(a, b) if n_other_members else 0.0)
    return pd.Series(scores, index=labels)


def test_kmeans_recovers_known_clusters_and_single_outlier(spark):
    rng = np.random.default_rng(6)
    true_labels = np.repeat([0, 1, 2], [20_000, 10_000, 1])
    values = np.array([[0, 0, 0], [10, 10, 0], [20, 0, 5000]])[true_labels]
    points = make_points(spark, values + rng.normal(size=values.shape))
    clustering = best_clusterings(points, [3])[3]
    assignments = collect_assignments(points, clustering)
    assert (assignments["cluster"] == true_labels).all()
    coordinates = assignments[FEATURE_COLUMNS].to_numpy()
    expected_inertia = (
        (coordinates - cluster_means(coordinates, true_labels)[true_labels]) ** 2
    ).sum()
    assert clustering.inertia == pytest.approx(expected_inertia)


def test_kmeans_converges_deterministically_on_overlapping_clusters(spark):
    values = np.random.default_rng(7).gamma(2.0, size=(6000, 3))
    points = make_points(spark, values)
    first_run, second_run = (
        collect_assignments(points, best_clusterings(points, [3])[3]) for _ in range(2)
    )
    coordinates = first_run[FEATURE_COLUMNS].to_numpy()
    labels = first_run["cluster"].to_numpy()
    assert (
        nearest_centre(coordinates, cluster_means(coordinates, labels)) == labels
    ).mean() > 0.998
    assert first_run.equals(second_run)


@pytest.mark.parametrize(
    "ks, starts, runs", [([3], 10, 10), ([3], 20, 20), (range(2, 11), 10, 90)]
)
def test_every_restart_uses_full_dataset(spark, monkeypatch, ks, starts, runs):
    points_per_step = []
    original_move_centres = kmeans._move_centres

    def spy_move_centres(centres, sums):
        points_per_step.append(sums[:, 0].sum())
        return original_move_centres(centres, sums)

    monkeypatch.setattr(kmeans, "_move_centres", spy_move_centres)
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    best_clusterings(
        make_points(spark, np.random.default_rng(3).normal(size=(5000, 3))), ks, starts
    )
    assert points_per_step == [5000] * runs


def test_kmeans_handles_fewer_distinct_points_than_clusters(spark):
    points = make_points(spark, [[0.0, 0.0, 1.0]] * 5 + [[1.0, 1.0, 1.0]] * 3)
    clustering = best_clusterings(points, [4])[4]
    assert (
        collect_assignments(points, clustering)["cluster"].tolist() == [0] * 5 + [1] * 3
    )
    assert clustering.inertia == pytest.approx(0, abs=1e-9)


def test_empty_cluster_centre_is_unchanged(spark):
    points = make_points(spark, [[0.0, 0.0, 0.0], [1.0, 0.0, 0.0]])
    [result] = run_lloyd(points, [np.array([[0.5, 0.0, 0.0], [9.0, 9.0, 9.0]])])
    assert result.centres.tolist() == [[0, 0, 0], [9, 9, 9]]


def test_silhouette_approximates_brute_force(spark):
    rng, n_points = np.random.default_rng(8), 4000
    values = np.vstack([rng.standard_t(3, (n_points - 1, 3)), [[300, 0, 0]]])
    position_labels = np.digitize(values[:, 0], [-1, 0.5, 200]).astype("int32")
    random_labels = rng.choice([3, 7], n_points, p=[0.95, 0.05]).astype("int32")
    points = make_points(
        spark, values, by_position=position_labels, at_random=random_labels
    )
    pdf = points.rows.toPandas()
    clusterings = {
        name: F.col(name).cast("int") for name in ("by_position", "at_random")
    }
    actual = silhouettes(points, clusterings | {"single": F.lit(0)}).toPandas()
    actual = actual.set_index(["clustering", "cluster"]).sort_index()
    assert actual.loc["single"].to_numpy().tolist() == [[n_points, 0, 0]]
    for name in clusterings:
        expected = brute_force_silhouettes(
            pdf[FEATURE_COLUMNS].to_numpy(), pdf[name].to_numpy()
        ).groupby(level=0)
        assert actual.loc[name, "size"].tolist() == expected.size().tolist()
        assert actual.loc[name, "silhouette"].tolist() == pytest.approx(
            expected.mean().tolist(), abs=0.005
        )


def test_silhouette_error_bound_holds_for_small_adjacent_segments(spark):
    rng = np.random.default_rng(11)
    values = rng.normal(size=(10_000, 3))
    values[:80] *= [0.03, 0, 0.1]
    segment = np.where(np.arange(10_000) < 80, 8, 0) + (values[:, 0] > 0)
    points = make_points(spark, values, segment=segment)
    pdf = points.rows.toPandas()
    expected = brute_force_silhouettes(
        pdf[FEATURE_COLUMNS].to_numpy(), pdf["segment"].to_numpy()
    )
    for tolerance in (0.02, 0.002):
        actual = silhouettes(
            points, {"own": F.col("segment").cast("int")}, tolerance
        ).toPandas()
        actual = actual.set_index("cluster").sort_index()
        errors = (actual["silhouette"] - expected.groupby(level=0).mean()).abs()
        assert (errors <= actual["error_bound"] + 1e-6).all()
        assert len(actual) == 4 and actual["error_bound"].max() <= tolerance


def test_k_sweep_silhouette_approximates_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(12)
    values = rng.normal(size=(10_000, 3)) + 4 * np.eye(3)[rng.choice(3, 10_000)]
    points = make_points(spark, values)
    clusterings = best_clusterings(points, [3], starts=2)
    monkeypatch.setattr(segmentation, "best_clusterings", lambda *_: clusterings)
    assignments = collect_assignments(points, clusterings[3])
    expected = brute_force_silhouettes(
        assignments[FEATURE_COLUMNS].to_numpy(), assignments["cluster"].to_numpy()
    ).mean()
    assert segmentation.sweep_k(points, [3]).first().silhouette == pytest.approx(
        expected, abs=0.005
    )


@pytest.fixture
def segmented(spark, medium_dir) -> pd.DataFrame:
    rfm_df = customers.net_rfm(spark, medium_dir)
    return rfm_df.join(
        read_table(spark, medium_dir, "customer_segments"), "customer_id", "left"
    ).toPandas()


def test_segment_silhouette_job_approximates_brute_force(spark, medium_dir, segmented):
    has_segment = segmented["segment"].notna().to_numpy()
    expected = brute_force_silhouettes(
        standardize_log_rfm(segmented)[has_segment],
        segmented["segment"].to_numpy()[has_segment],
    )
    actual = (
        segments.segment_silhouette(spark, medium_dir).toPandas().sort_values("segment")
    )
    assert (
        actual["customer_count"].tolist() == expected.groupby(level=0).size().tolist()
    )
    assert actual["silhouette"].tolist() == pytest.approx(
        expected.groupby(level=0).mean().tolist(), abs=0.002
    )
    assert actual["overall_silhouette"].tolist() == pytest.approx(
        [expected.mean()] * len(actual), abs=0.002
    )


def test_refined_segments_match_reference_lloyd_iterations(
    spark, medium_dir, segmented
):
    points = standardize_log_rfm(segmented)
    has_segment = segmented["segment"].notna().to_numpy()
    initial_labels = segmented["segment"].to_numpy()[has_segment]
    centres = cluster_means(points[has_segment], initial_labels)
    for _ in range(20):
        assignments = nearest_centre(points, centres)
        centres[np.unique(assignments)] = cluster_means(points, assignments)
    actual = dict(segments.refine_segments(spark, medium_dir).drop("segment").collect())
    assert actual == dict(
        zip(segmented["customer_id"], np.unique(initial_labels)[assignments])
    )


def test_k_sweep_inertia_is_close_to_best_reference_restart(spark, odd_dir):
    points = standardize_log_rfm(customers.net_rfm(spark, odd_dir).toPandas())
    rng = np.random.default_rng(9)

    def run_reference_kmeans(k: int) -> float:
        centres = rng.choice(points, k, replace=False)
        for _ in range(25):
            assignments = nearest_centre(points, centres)
            centres[np.unique(assignments)] = cluster_means(points, assignments)
        return ((points - centres[assignments]) ** 2).sum()

    sweep = segments.k_sweep(spark, odd_dir).toPandas().set_index("k").sort_index()
    assert (
        list(sweep.index) == list(range(2, 11))
        and (sweep["customer_count"] == len(points)).all()
    )
    for k, inertia in sweep["inertia"].items():
        assert inertia == pytest.approx(
            min(run_reference_kmeans(k) for _ in range(60)), rel=0.1
        )
    assert list(sweep.index[sweep["is_elbow"]]) == [sweep["inertia"].diff(-1).idxmax()]
    assert list(sweep.index[sweep["is_best_silhouette"]]) == [
        sweep["silhouette"].loc[3:].idxmax()
    ]


def test_suggest_k_breaks_ties_by_smallest_k():
    inertia = {2: 10.0, 3: 9.0, 4: 6.0, 5: 3.0}
    assert segmentation.suggest_k(inertia, {2: 0.9, 3: 0.4, 4: 0.5, 5: 0.5}) == (3, 4)
