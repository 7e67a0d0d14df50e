"""Exact Hamming k-NN search with multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Binary codes are split into m segments, each with its own hash table. Two codes that differ in fewer
than m(r + 1) bits differ in at most r bits of some segment. The search therefore increases one
segment's radius at a time, extending the overall search radius by one bit per step, and stops once
k verified candidates lie within that radius.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.workspace import materialize

_MAX_SEGMENT_BITS = 20
_MAX_TASKS = 100_000


class MultiIndex:
    """Per-segment hash tables over binary codes, given as a byte matrix with one row per code."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        num_bits = 8 * codes.shape[1]
        # Segments of about log2(n) bits give about one code per bucket.
        segment_bits = min(max(math.log2(len(codes)), 4), _MAX_SEGMENT_BITS)
        self._segments = np.array_split(
            np.arange(num_bits), math.ceil(num_bits / segment_bits)
        )
        self._tables = []
        for segment, keys in zip(self._segments, self._keys(codes).T):
            buckets = np.arange(2 ** len(segment))
            xor_masks = [
                buckets[np.bitwise_count(buckets) == r] for r in range(len(segment) + 1)
            ]
            sizes = np.bincount(keys, minlength=len(buckets))
            self._tables.append((np.argsort(keys), np.cumsum(sizes), sizes, xor_masks))

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the k nearest row indices, their distances and the number of candidates verified.

        Ties are broken by lowest row index.
        """
        [keys] = self._keys(query[None])
        rows = distances = np.zeros(0, np.int64)
        seen = np.zeros(len(self._codes), bool)
        for search_radius in range(8 * len(query) + 1):
            segment_radius, segment = divmod(search_radius, len(self._segments))
            hits = self._probe(segment, keys[segment], segment_radius)
            hits = hits[~seen[hits]]
            seen[hits] = True
            hit_distances = np.bitwise_count(self._codes[hits] ^ query).sum(
                axis=1, dtype=np.int64
            )
            rows = np.append(rows, hits)
            distances = np.append(distances, hit_distances)
            if np.count_nonzero(distances <= search_radius) >= k or len(rows) == len(
                seen
            ):
                break
        top_k = np.argsort(distances * len(seen) + rows)[:k]
        return rows[top_k], distances[top_k], len(rows)

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(codes, axis=1)
        return np.column_stack(
            [bits[:, idx] @ (1 << np.arange(len(idx))) for idx in self._segments]
        )

    def _probe(self, segment: int, key: int, radius: int) -> np.ndarray:
        """Return the indices of rows whose segment is exactly ``radius`` bits from ``key``."""
        rows, ends, sizes, xor_masks = self._tables[segment]
        buckets = key ^ xor_masks[radius]
        counts = sizes[buckets]
        return rows[
            np.repeat(ends[buckets] - np.cumsum(counts), counts)
            + np.arange(counts.sum())
        ]


def sign_code(vector_col: str) -> Column:
    """Binary-quantize a vector: 1 for each positive element, otherwise 0, padded to whole bytes.

    Null and NaN elements map to 0. Returns null for a null or empty vector.
    """

    def to_hex(offset: Column) -> Column:
        values = (
            F.nanvl(F.get(vector_col, offset + bit), F.lit(0.0)) for bit in range(8)
        )
        bits = (
            F.when(value > 0, 128 >> bit).otherwise(0)
            for bit, value in enumerate(values)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    offsets = F.sequence(F.lit(0), F.size(vector_col) - 1, F.lit(8))
    return F.when(
        F.size(vector_col) > 0, F.unhex(F.array_join(F.transform(offsets, to_hex), ""))
    )


def nearest_codes(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    key_col: str = "vec_id",
    code_col: str = "code",
    shard_rows: int = 2**16,
    queries_per_block: int = 2**14,
) -> DataFrame:
    """Find each query's k nearest neighbours by Hamming distance.

    Returns ``query_id``, ``rank``, ``neighbour_id`` and ``distance``. Both inputs need an integer
    ``key_col`` and a binary ``code_col``. The corpus is hash-partitioned by key into shards of up
    to roughly ``shard_rows``, so duplicate codes do not cause skew. Each query block runs an exact
    search on each shard's index, and only the top k rows per query and shard are merged.

    Ties are broken by lowest key, and a query that is in the corpus matches itself. Rows with a
    null key or a null or empty code are dropped. Rows are deduplicated by key, keeping the lowest
    code. Only codes of equal length are compared, so a query may have fewer than k neighbours, or
    none.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def prepare_codes(df: DataFrame) -> DataFrame:
        codes_df = df.select(
            F.col(key_col).cast("long").alias("id"), F.col(code_col).alias("code")
        )
        min_code = F.min(F.nullif("code", F.lit(b""))).alias("code")
        return materialize(codes_df.groupBy("id").agg(min_code).dropna())

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")
        )
        # These partitions are small but CPU-heavy, so adaptive execution must not coalesce them.
        num_tasks = min(2 * num_buckets * num_replicas, _MAX_TASKS)
        replicated_df = bucketed_df.withColumn(replica_col, replica_id).repartition(
            num_tasks, "shard", "block"
        )
        return replicated_df.groupBy("shard", "block")

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        queries_by_length = _group_by_code_length(query_block)
        for length, (ids, codes) in _group_by_code_length(shard.sort_by("id")).items():
            index = MultiIndex(codes)
            for query_id, query in zip(*queries_by_length.get(length, ())):
                nearest, distances, _ = index.nearest(query, k)
                results.append(
                    np.stack([np.full_like(nearest, query_id), ids[nearest], distances])
                )
        return pa.table(
            list(np.hstack(results)), ["query_id", "neighbour_id", "distance"]
        )

    corpus_df = prepare_codes(corpus_df)
    queries_df = prepare_codes(queries_df)
    parallelism = corpus_df.sparkSession.sparkContext.defaultParallelism
    row_count = corpus_df.count()
    num_shards = max(
        math.ceil(row_count / shard_rows), min(parallelism, row_count // 1024), 1
    )
    num_blocks = max(math.ceil(queries_df.count() / queries_per_block), 1)
    candidates_df = (
        partition_and_replicate(corpus_df, "shard", num_shards, "block", num_blocks)
        .cogroup(
            partition_and_replicate(
                queries_df, "block", num_blocks, "shard", num_shards
            )
        )
        .applyInArrow(search_shard, "query_id long, neighbour_id long, distance long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _group_by_code_length(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each code length to the ids and byte matrix of the codes with that length."""
    codes = table["code"].to_numpy()
    lengths = np.array([len(code) for code in codes])
    return {
        length: (
            table["id"].to_numpy()[lengths == length],
            np.frombuffer(b"".join(codes[lengths == length]), np.uint8).reshape(
                -1, length
            ),
        )
        for length in set(lengths.tolist())
    }
