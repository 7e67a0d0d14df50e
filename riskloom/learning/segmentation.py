"""Customer segmentation on recency, frequency and monetary value (RFM) features."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import as_number, clip, log_scale, number_literal
from riskloom.learning.kmeans import Points, best_clusterings, run_lloyd
from riskloom.learning.silhouette import mean_silhouette, silhouettes
from riskloom.operators.columns import Series, numbers, global_aggregate
from riskloom.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    compute_iqr_fences,
)
from riskloom.schema import DEFAULT_SEED, RFM
from riskloom.sources.workspace import SMALL_TABLE_ROWS, create_local_dataframe, settle


def raw_measures() -> Series:
    """Return untransformed recency, frequency and monetary features."""
    return {f"{name}_z": as_number(name) for name in RFM}


def log_measures() -> Series:
    """Return RFM features with the long-tailed frequency and monetary values log-scaled."""
    return {
        "recency_z": as_number("recency"),
        "frequency_log_z": log_scale("frequency"),
        "monetary_log_z": log_scale("monetary"),
    }


def cap_spending(rfm_df: DataFrame) -> tuple[DataFrame, Series]:
    """Add ``monetary_capped`` (clipped at the upper IQR fence) and ``monetary_log``.

    Also return the clustering features, with missing recency imputed by the median.
    """
    quartiles = compute_exact_quantiles(
        rfm_df, numbers(["recency", "monetary"]), QUARTILES
    )
    (_, median_recency, _), (q1, _, q3) = quartiles["recency"], quartiles["monetary"]
    _, upper_fence = compute_iqr_fences(q1, q3)
    capped_df = rfm_df.withColumn("monetary_capped", clip("monetary", high=upper_fence))
    feature_exprs = {
        "recency_z": F.coalesce(as_number("recency"), number_literal(median_recency)),
        "frequency_z": as_number("frequency"),
        "monetary_log_z": F.col("monetary_log"),
    }
    return (
        capped_df.withColumn("monetary_log", log_scale("monetary_capped")),
        feature_exprs,
    )


def sweep_k(
    points: Points,
    ks: Sequence[int] = range(2, 11),
    starts: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the best run's inertia and silhouette for each k, flagging the two suggested ks."""
    best = best_clusterings(points, ks, starts, seed)
    scores_df = silhouettes(
        points, {f"k{k}": best[k].assign(points.coordinates) for k in ks}
    )
    mean_scores = dict(scores_df.groupBy("clustering").agg(mean_silhouette()).collect())
    inertia = {k: best[k].inertia for k in ks}
    silhouette = {k: mean_scores.get(f"k{k}", 0.0) for k in ks}
    elbow_k, silhouette_k = suggest_k(inertia, silhouette)
    return create_local_dataframe(
        points.rows.sparkSession,
        [
            (
                k,
                points.count,
                inertia[k],
                silhouette[k],
                k == elbow_k,
                k == silhouette_k,
            )
            for k in ks
        ],
        "k int, customer_count long, inertia double, silhouette double,"
        " is_elbow boolean, is_best_silhouette boolean",
    )


def suggest_k(
    inertia: dict[int, float], silhouette: dict[int, float], min_k: int = 3
) -> tuple[int | None, int | None]:
    """Return the k before the largest inertia drop and the best k >= ``min_k`` by silhouette."""
    ks = sorted(inertia)
    drops = {k: inertia[k] - inertia[next_k] for k, next_k in zip(ks, ks[1:])}
    valid_ks = [k for k in ks if k >= min_k]
    return max(drops, key=drops.get, default=None), max(
        valid_ks, key=silhouette.get, default=None
    )


def segment_centres(points: Points, segment: str) -> DataFrame:
    """Compute each segment's size, centre and inertia (sum of squared distances to the centre)."""
    inertia = F.count("*") * sum(F.var_pop(name) for name in points.coordinates)
    return (
        points.rows.filter(F.col(segment).isNotNull())
        .groupBy(segment)
        .agg(
            F.count("*").alias("customer_count"),
            *(F.avg(name).alias(name) for name in points.coordinates),
            inertia.alias("inertia"),
        )
    )


def segment_tightness(points: Points, segment: str) -> DataFrame:
    """Return ``segment_centres`` with the ``total_inertia`` of all segments added to every row."""
    centres_df = settle(segment_centres(points, segment))
    return centres_df.withColumn(
        "total_inertia", global_aggregate(centres_df, F.sum("inertia"))
    )


def refine(points: Points, segment: str, max_iterations: int = 20) -> DataFrame:
    """Add ``cluster`` by running k-means from the segment centres, preserving the segment ids."""
    centres_df = settle(
        segment_centres(points, segment).select(segment, *points.coordinates)
    )
    if not centres_df.isLocal():
        raise ValueError(
            f"k-means takes at most {SMALL_TABLE_ROWS} segments as its start"
        )
    centres = sorted(centres_df.collect())
    if not centres:
        return points.rows.withColumn("cluster", F.col(segment))
    [result] = run_lloyd(
        points, [np.array([centre[1:] for centre in centres])], max_iterations
    )
    segment_ids = F.lit([centre[0] for centre in centres])
    return points.rows.withColumn(
        "cluster", segment_ids[result.assign(points.coordinates)]
    )


def segment_silhouettes(points: Points, segment: str) -> DataFrame:
    """Return each segment's size and mean silhouette, and the mean over all segmented customers."""
    segmented_points = replace(
        points, rows=points.rows.filter(F.col(segment).isNotNull())
    )
    scores_df = silhouettes(segmented_points, {segment: F.col(segment)})
    return scores_df.select(
        F.col("cluster").alias(segment),
        F.col("size").alias("customer_count"),
        "silhouette",
        global_aggregate(scores_df, mean_silhouette()).alias("overall_silhouette"),
    )
