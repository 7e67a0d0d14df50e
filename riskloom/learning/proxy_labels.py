"""Proxy labels for credit risk: cluster customers by behaviour and label the riskiest cluster.

The three labellers differ in their clustering features and in how they select that cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import safe_ratio
from riskloom.learning.kmeans import Points, best_clusterings
from riskloom.learning.segmentation import cap_spending, log_measures, raw_measures
from riskloom.operators import risk
from riskloom.operators.columns import (
    Series,
    global_aggregate,
    require_columns,
    require_rows,
)
from riskloom.operators.customers import net_rfm, spending_rfm
from riskloom.schema import CUSTOMER, DEFAULT_SEED, LABEL, RFM
from riskloom.sources.workspace import settle

CLUSTER = "cluster"
CLUSTER_COUNT = 3
MIN_CUSTOMERS = 10


@dataclass(frozen=True)
class ProxyLabels:
    """Labelled customers, per-cluster risk scores, and the names of the clustering features."""

    customers: DataFrame
    clusters: DataFrame
    coordinates: tuple[str, ...]

    def summary(self) -> DataFrame:
        """Return one nested row with totals, class stats, the chosen cluster and cluster scores."""
        total = F.col("total_customers")

        def build_class_stats(name: str) -> Column:
            return F.struct(
                F.col(name).alias("count"), safe_ratio(name, total).alias("share")
            )

        # The collected list has only k entries, one per cluster.
        entries = F.collect_list(
            F.struct(CLUSTER, "risk_score", "customer_count", "is_riskiest")
        )
        riskiest = F.filter("clusters", lambda entry: entry["is_riskiest"])[0]
        return (
            self.customers.agg(
                F.count("*").alias("total_customers"),
                F.count_if(F.col(LABEL) == 0).alias("low"),
                F.count_if(F.col(LABEL) == 1).alias("high"),
            )
            .withColumn(
                "clusters", global_aggregate(self.clusters, F.sort_array(entries))
            )
            .select(
                total,
                build_class_stats("low").alias("low_risk"),
                build_class_stats("high").alias("high_risk"),
                riskiest[CLUSTER].alias("chosen_cluster"),
                F.lit(list(self.coordinates)).alias("features"),
                F.transform(
                    "clusters",
                    lambda c: c.withField("share", c["customer_count"] / total),
                ).alias("clusters"),
            )
        )


def label_by_ratio(features: DataFrame, seed: int = DEFAULT_SEED) -> ProxyLabels:
    """Cluster on capped spending and score the clusters relative to the maximum values.

    Labels are rebalanced if the high-risk class is too large. In all labellers, ``features`` is a
    materialized table from ``customer_features``.
    """
    require_columns(features, [CUSTOMER, *RFM])
    require_rows(features, MIN_CUSTOMERS)
    capped_df, feature_exprs = cap_spending(spending_rfm(features))
    labels = _label_by_clustering(
        capped_df, feature_exprs, risk.risk_by_ratio, starts=10, seed=seed
    )
    return replace(labels, customers=risk.rebalance_labels(labels.customers))


def label_by_recency(features: DataFrame, seed: int = DEFAULT_SEED) -> ProxyLabels:
    """Cluster on raw net RFM values and label the least recently active cluster."""
    return _label_by_clustering(
        net_rfm(features), raw_measures(), risk.risk_by_recency, starts=10, seed=seed
    )


def label_by_zscore(features: DataFrame, seed: int = DEFAULT_SEED) -> ProxyLabels:
    """Cluster on log-scaled net RFM values and label the riskiest cluster by z-score."""
    return _label_by_clustering(
        net_rfm(features), log_measures(), risk.risk_by_zscore, starts=20, seed=seed
    )


LABELLERS = {
    "ratio": label_by_ratio,
    "recency": label_by_recency,
    "zscore": label_by_zscore,
}


def _label_by_clustering(
    rfm_df: DataFrame,
    feature_exprs: Series,
    score_clusters: Callable[[DataFrame, str], DataFrame],
    *,
    starts: int,
    seed: int,
) -> ProxyLabels:
    points = Points.standardized(rfm_df, CUSTOMER, feature_exprs)
    best = best_clusterings(points, [CLUSTER_COUNT], starts, seed)[CLUSTER_COUNT]
    assigned_df = points.rows.select(
        CUSTOMER, *RFM, best.assign(points.coordinates).alias(CLUSTER)
    )
    clusters_df = settle(score_clusters(assigned_df, CLUSTER))
    labelled_df = risk.label_riskiest(assigned_df, clusters_df, CLUSTER)
    return ProxyLabels(labelled_df, clusters_df, points.coordinates)
