"""Customer segmentation jobs: selecting k, evaluating cluster quality and scoring segment risk."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numeric import signed_log1p
from riskloom.learning import segmentation
from riskloom.learning.kmeans import Points
from riskloom.operators import risk
from riskloom.operators.cleaning import standardize
from riskloom.operators.columns import numbers, stack
from riskloom.operators.customers import net_rfm, spending_rfm
from riskloom.operators.distributions import (
    density_grids,
    grouped_box_stats,
    histograms,
)
from riskloom.plans.inputs import load_rfm_features
from riskloom.schema import CUSTOMER, DEFAULT_SEED, LABEL, RFM

SEGMENT = "segment"


def capped_rfm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main labeller's standardized RFM features, with spending capped and log-scaled."""
    capped, measures = segmentation.cap_spending(
        spending_rfm(load_rfm_features(spark, data_dir))
    )
    return standardize(capped, measures).drop(*RFM)


def k_sweep(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-means for k from 2 to 10 and suggest a k by the elbow method and silhouette score."""
    return segmentation.sweep_k(
        _standardize_rfm(net_rfm(load_rfm_features(spark, data_dir))), seed=seed
    )


def refine_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-cluster all customers, starting from the current centroids to preserve segment IDs."""
    refined = segmentation.refine(_load_points_with_segments(spark, data_dir), SEGMENT)
    return refined.select(CUSTOMER, SEGMENT, "cluster")


def segment_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's centroid and inertia."""
    points = _load_points_with_segments(spark, data_dir)
    centroid_aliases = {
        coordinate: f"centre_{name}"
        for coordinate, name in zip(points.coordinates, RFM)
    }
    return segmentation.segment_tightness(points, SEGMENT).withColumnsRenamed(
        centroid_aliases
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment silhouette scores, from -1 (poorly separated) to 1 (well separated)."""
    return segmentation.segment_silhouettes(
        _load_points_with_segments(spark, data_dir), SEGMENT
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev, min and max of recency, frequency and net value per segment."""
    return risk.compute_segment_profile(
        net_rfm(_load_segmented_customers(spark, data_dir), SEGMENT), SEGMENT
    )


def segment_risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score segment risk from 0 to 1, normalizing by the maximum recency, frequency and spending."""
    customers = spending_rfm(_load_segmented_customers(spark, data_dir), SEGMENT)
    return risk.risk_by_ratio(customers, SEGMENT).select(
        SEGMENT,
        "customer_count",
        "customer_pct",
        "avg_recency",
        "avg_frequency",
        "median_monetary",
        "risk_score",
        "is_riskiest",
    )


def segment_risk_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score relative segment risk using z-scores and flag the most dormant segment."""
    scores = risk.risk_by_zscore(
        net_rfm(_load_segmented_customers(spark, data_dir), SEGMENT), SEGMENT
    )
    is_most_dormant = risk.has_highest_score(scores, SEGMENT, "avg_recency")
    return scores.withColumn("is_most_dormant", is_most_dormant).drop("customer_count")


def segment_labels_rebalanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the riskiest segment as high risk and rebalance if it covers over 60% of customers."""
    customers = spending_rfm(_load_segmented_customers(spark, data_dir), SEGMENT)
    scores = risk.risk_by_ratio(customers, SEGMENT)
    labelled = risk.label_riskiest(customers, scores, SEGMENT, "first_label")
    return risk.rebalance_labels(labelled, "first_label").select(
        CUSTOMER, SEGMENT, "first_label", LABEL
    )


def segment_recency_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Compute a recency histogram per segment, with bins spanning that segment's range."""
    customers = spending_rfm(_load_segmented_customers(spark, data_dir), SEGMENT)
    return histograms(customers, SEGMENT, "recency", bins, "customer_count")


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for recency, frequency and net value per segment."""
    customers = net_rfm(_load_segmented_customers(spark, data_dir), SEGMENT)
    unpivoted = stack(customers, numbers(RFM), "measure", [SEGMENT])
    return grouped_box_stats(unpivoted, [SEGMENT, "measure"])


def segment_density_grids(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Compute 2D histograms per segment for each pair of recency, log frequency and log value.

    Unlike scatter plots, binned counts do not grow with the number of customers. The signed log
    transform ensures that customers with a negative net value are included.
    """
    log_features = {
        f"{name}_log": signed_log1p(name) for name in ("frequency", "monetary")
    }
    customers = net_rfm(_load_segmented_customers(spark, data_dir), SEGMENT)
    grids = density_grids(customers, numbers(["recency"]) | log_features, SEGMENT, bins)
    return grids.withColumnRenamed("row_count", "customer_count")


def _load_segmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_rfm_features(spark, data_dir, "customer_segments").dropna(
        subset=SEGMENT
    )


def _standardize_rfm(rfm: DataFrame) -> Points:
    return Points.standardized(rfm, CUSTOMER, segmentation.log_measures())


def _load_points_with_segments(spark: SparkSession, data_dir: str) -> Points:
    """Load standardized points for all paying customers, as unsegmented ones affect scaling too."""
    return _standardize_rfm(
        net_rfm(load_rfm_features(spark, data_dir, "customer_segments"), SEGMENT)
    )
