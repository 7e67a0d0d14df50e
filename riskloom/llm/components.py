"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of an edge list to its ``root``, the minimum node id in its component.

    The input has two integer columns. Roots themselves have no output row. Each iteration only
    aggregates a minimum per node and joins it back, so adjacency lists are never collected and
    adaptive query execution can split skewed joins on high-degree nodes.
    """
    pairs = edge_list.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges = pairs.select(F.greatest("one", "other"), F.least("one", "other")).toDF(
        "node", "root"
    )
    while True:
        edges = materialize(edges.distinct())
        symmetric_edges = edges.union(edges.select("root", "node")).toDF(
            "hub", "neighbour"
        )
        node_stats = materialize(
            symmetric_edges.groupBy("hub").agg(
                F.least("hub", F.min("neighbour")).alias("least"),
                F.count("*").alias("degree"),
            )
        )
        if not node_stats.filter(
            (F.col("least") < F.col("hub")) & (F.col("degree") > 1)
        ).count():
            return edges
        large_stars = edges.join(node_stats, F.col("root") == F.col("hub")).select(
            "node", "least"
        )
        edges = _small_star(materialize(large_stars.toDF("node", "root").distinct()))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    other_edges = edges.join(min_neighbours, "node").filter(
        F.col("root") != F.col("least")
    )
    return min_neighbours.union(other_edges.select("root", "least")).toDF(
        "node", "root"
    )
