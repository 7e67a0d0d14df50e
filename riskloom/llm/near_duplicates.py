"""Near-duplicate clustering using weighted MinHash LSH over TF-IDF word shingles.

1. Remove exact duplicates and compute shingle weights for each distinct text.
2. Prune texts with too much weight on unique shingles to reach the threshold with any other text.
   Compute MinHash signatures for the rest; texts that match on a band share an LSH bucket.
3. Verify each bucket member against the bucket's pivot, its most typical member. This links a
   group of any size with one comparison per member.
4. A member still outside its pivot's cluster (unmatched, flagged by ``is_stray``) may match another
   member. Partition that pivot's members into tiles of bounded size and compare each unmatched
   tile with every tile, in tasks that return only edges between clusters.

This preserves all connectivity within a bucket. Step 4 is the only superlinear step: its cost per
pivot is the number of unmatched members times the total number of members.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.blocks import sanitize_text
from riskloom.llm.components import connected_components
from riskloom.llm.shingles import WeightedText, map_weighted_texts
from riskloom.llm.weighted_minhash import (
    band_keys,
    intersection_weight,
    consistent_samples,
)
from riskloom.operators.joins import join_lookup, join_summary
from riskloom.sources.workspace import materialize

_SKETCH_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "weight": pa.float64(),
        "typicality": pa.float64(),
        "buckets": pa.list_(pa.int64()),
        "shingles": pa.binary(),
        "weights": pa.binary(),
    }
)

# Exact duplicates that would fill more than this fraction of a block are dropped before the text
# shuffle. The remaining duplicates land in the same block and are deduplicated there.
_HEAVY_DUPLICATE_SHARE = 1 / 16
_ROW_BYTES = 32

_TILES_PER_BLOCK = 4
_EPSILON = 1e-9
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. The default bands miss 1 in 20,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5
    seed: int = 42


def duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id`` (its cluster's minimum id) and ``is_kept``.

    Clusters are connected components in which an edge joins texts that are identical or have a
    weighted Jaccard similarity at or above the threshold. Word comparison is case-insensitive. Null
    text is treated as empty, and a text without words only matches exact duplicates. Rows with a
    null id are dropped. An id with multiple texts gets the minimum of their cluster ids.
    """
    texts = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text"))
        .filter(F.col("doc_id").isNotNull())
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    )
    row_bytes = F.octet_length("text").cast("long") + _ROW_BYTES
    doc_digests = materialize(texts.select("doc_id", "digest", row_bytes.alias("size")))
    digest_groups = materialize(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.max("size").alias("size"),
        )
    )
    sketches = _build_sketches(texts, digest_groups, config, block_bytes)
    clusters = _cluster_near_duplicates(
        sketches, config.threshold - _EPSILON, block_bytes // _TILES_PER_BLOCK
    )
    return (
        doc_digests.join(digest_groups.join(clusters, "node", "left"), "digest")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("root", "node")).alias("class_id"))
        .withColumn("is_kept", F.col("doc_id") == F.col("class_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster found by ``duplicate_classes``."""
    canonical_ids = duplicate_classes(docs, config).filter("is_kept").select("doc_id")
    return docs.join(canonical_ids, "doc_id", "semi").dropDuplicates(["doc_id", "text"])


def _build_sketches(
    texts: DataFrame,
    digest_groups: DataFrame,
    config: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Compute LSH buckets and shared shingles for distinct texts that may have a near duplicate."""

    def build_sketch(text: WeightedText) -> dict | None:
        is_shared = text.frequencies > 1
        total_weight = text.weights.sum()
        shared_weight = text.weights[is_shared].sum()
        if shared_weight < (config.threshold - _EPSILON) * total_weight:
            return None
        num_samples = config.bands * config.band_samples
        signature = consistent_samples(
            text.shingles, text.weights, num_samples, config.seed
        )
        return {
            "node": text.doc_id,
            "weight": total_weight,
            "typicality": np.log(text.frequencies).mean(),
            "buckets": band_keys(signature, config.bands),
            "shingles": text.shingles[is_shared].tobytes(),
            "weights": text.weights[is_shared].tobytes(),
        }

    num_distinct, total_bytes = digest_groups.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(total_bytes / block_bytes), parallelism)
    duplicate_bytes = (F.col("copies") - 1) * F.col("size")
    heavy_hitters = digest_groups.filter(
        duplicate_bytes > _HEAVY_DUPLICATE_SHARE * block_bytes
    ).select("digest", "node")
    block_id = F.pmod(F.xxhash64("digest"), F.lit(num_blocks)).cast("int")
    blocks = (
        join_summary(texts, heavy_hitters, ["digest"])
        .filter(F.col("doc_id") == F.coalesce("node", "doc_id"))
        .select(block_id.alias("block"), "doc_id", "text")
    )
    shingle_words = config.shingle_words
    return _checkpoint_with_shuffle_cleanup(
        map_weighted_texts(
            blocks,
            num_blocks,
            num_distinct,
            shingle_words,
            build_sketch,
            _SKETCH_SCHEMA,
        )
    )


def _cluster_near_duplicates(
    sketches: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its cluster."""
    bucket_members = sketches.select(
        "node", "typicality", F.explode("buckets").alias("bucket")
    )
    most_typical = F.max_by("node", F.struct("typicality", "node"))
    pivots = bucket_members.groupBy("bucket").agg(most_typical.alias("pivot"))
    candidate_pairs = join_lookup(bucket_members, pivots, ["bucket"]).filter(
        F.col("node") != F.col("pivot")
    )
    scored_pairs = _verify_pairs(candidate_pairs.select("node", "pivot"), sketches)
    matched_pairs = scored_pairs.filter(F.col("similarity") >= threshold)
    clusters = connected_components(matched_pairs.select("node", "pivot"))

    def find_edges(texts: pa.Table) -> pa.Table:
        return _link_tile_pair(texts, threshold)

    tile_pairs = _group_by_tile_pair(scored_pairs, clusters, sketches, tile_bytes)
    extra_edges = materialize(
        tile_pairs.applyInArrow(find_edges, "node long, root long")
    )
    return (
        connected_components(clusters.union(extra_edges))
        if extra_edges.count()
        else clusters
    )


def _group_by_tile_pair(
    scored_pairs: DataFrame, clusters: DataFrame, sketches: DataFrame, tile_bytes: int
):
    """Group members by tile pair for each pivot whose members span multiple clusters.

    Unmatched members fill the first tiles. Tile pairs with no unmatched members need no comparison.
    """
    root = F.coalesce("root", "node")
    is_unmatched = F.col("is_stray")
    tile = F.col("tile")
    members = materialize(
        scored_pairs.join(clusters, "node", "left")
        .join(clusters.toDF("pivot", "pivot_root"), "pivot", "left")
        .withColumns(
            {"root": root, "is_stray": root != F.coalesce("pivot_root", "pivot")}
        )
    )
    unmatched_tiles_expr, matched_tiles_expr = (
        F.ceil(F.sum(F.when(condition, F.col("size")).otherwise(0)) / tile_bytes)
        for condition in (is_unmatched, ~is_unmatched)
    )
    tile_counts = (
        members.groupBy("pivot")
        .agg(
            F.when(F.min("root") < F.max("root"), unmatched_tiles_expr).alias(
                "stray_tiles"
            ),
            (unmatched_tiles_expr + matched_tiles_expr).alias("tiles"),
        )
        .dropna()
    )
    unmatched_tiles = F.col("stray_tiles")
    total_tiles = F.col("tiles")
    node_hash = F.xxhash64("node")
    assigned_tile = F.when(is_unmatched, F.pmod(node_hash, unmatched_tiles)).otherwise(
        unmatched_tiles + F.pmod(node_hash, total_tiles - unmatched_tiles)
    )
    partner_tiles = F.sequence(
        F.lit(0), F.when(is_unmatched, total_tiles).otherwise(unmatched_tiles) - 1
    )
    return (
        members.join(materialize(tile_counts), "pivot")
        .join(
            sketches.select("node", "weight", "shingles", "weights").hint("merge"),
            "node",
        )
        .withColumn("tile", assigned_tile)
        .withColumn("partner", F.explode(partner_tiles))
        .withColumns(
            {"first": F.least(tile, "partner"), "second": F.greatest(tile, "partner")}
        )
        .groupBy("pivot", "first", "second")
    )


def _link_tile_pair(texts: pa.Table, threshold: float) -> pa.Table:
    """Compare the texts of two tiles and return edges between clusters with matching texts."""
    tiles, total_weights, pivot_similarity = (
        texts[name].to_numpy() for name in ("tile", "weight", "similarity")
    )
    shingles = [
        np.frombuffer(buffer, np.uint64) for buffer in texts["shingles"].to_pylist()
    ]
    weights = np.frombuffer(b"".join(texts["weights"].to_pylist()))
    offsets = np.cumsum([0, *map(len, shingles)])
    unique_shingles, col_indices = np.unique(
        np.concatenate(shingles), return_inverse=True
    )
    roots, edges = texts["root"].to_numpy().copy(), []
    is_pending = tiles == texts["second"][0].as_py()
    for row in np.flatnonzero(tiles == texts["first"][0].as_py()):
        is_pending[row] = False
        # Jaccard distance is a metric, so prune by the triangle inequality with the pivot.
        within_bound = np.abs(pivot_similarity - pivot_similarity[row]) <= 1 - threshold
        if not (
            is_candidate := is_pending & within_bound & (roots != roots[row])
        ).any():
            continue
        dense_weights = np.zeros(len(unique_shingles))
        row_slice = slice(offsets[row], offsets[row + 1])
        dense_weights[col_indices[row_slice]] = weights[row_slice]
        intersections = np.add.reduceat(
            np.minimum(dense_weights[col_indices], weights), offsets[:-1]
        )
        matched_roots = np.unique(
            roots[
                is_candidate
                & (
                    _jaccard(intersections, total_weights, total_weights[row])
                    >= threshold
                )
            ]
        )
        edges += [(root, roots[row]) for root in matched_roots]
        roots[np.isin(roots, matched_roots)] = roots[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])


def _verify_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Compute the exact ``similarity`` and node size for each distinct (``node``, ``pivot``)."""

    @F.arrow_udf("double")
    def compute_intersections(
        left_vectors: pa.Array, right_vectors: pa.Array
    ) -> pa.Array:
        def unpack_vector(vector: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
            shingles = np.frombuffer(vector["shingles"].as_buffer(), np.uint64)
            return shingles, np.frombuffer(vector["weights"].as_buffer())

        intersections = [
            intersection_weight(*unpack_vector(a), *unpack_vector(b))
            for a, b in zip(left_vectors, right_vectors)
        ]
        return pa.array(intersections, pa.float64())

    vectors = sketches.select("node", F.struct("weight", "shingles", "weights")).hint(
        "merge"
    )
    pivot_vector = F.col("one")
    node_vector = F.col("other")
    return _checkpoint_with_shuffle_cleanup(
        materialize(pairs.distinct())
        .join(vectors.toDF("pivot", "one"), "pivot")
        .join(vectors.toDF("node", "other"), "node")
        .withColumn("common", compute_intersections(pivot_vector, node_vector))
        .withColumn(
            "similarity",
            _jaccard(F.col("common"), pivot_vector["weight"], node_vector["weight"]),
        )
        .withColumn(
            "size", F.length(node_vector["shingles"]) + F.length(node_vector["weights"])
        )
        .select("node", "pivot", "similarity", "size")
    )


def _jaccard(intersection, left_weight, right_weight):
    return intersection / (left_weight + right_weight - intersection)


def _checkpoint_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # A DataFrame reads the setting when it is created.
        df_with_cleanup = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
    return materialize(df_with_cleanup)
