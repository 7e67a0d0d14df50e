"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

One row per shingle would shuffle many times the corpus size. Instead, texts are partitioned into
blocks, and each block looks up its distinct shingles' frequencies in bulk via ``packed_counts``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.blocks import hash_words, splitmix64, split_words
from riskloom.llm.packed_counts import (
    REQUEST_SCHEMA,
    Route,
    serve_count_requests,
    decode_totals,
)

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class WeightedText:
    """A text's distinct shingle hashes, ascending, with their weights and document frequencies."""

    doc_id: int
    shingles: np.ndarray
    weights: np.ndarray
    frequencies: np.ndarray


def tf_idf(term_counts: np.ndarray, doc_freqs: np.ndarray, texts: int) -> np.ndarray:
    """Compute TF-IDF weights as (1 + ln tf) * (1 + ln(N / df) / ln N).

    The IDF factor ranges from 1 for a shingle in all N texts to 2 for one in a single text. Without
    this lower bound, a large cluster of near-duplicates would down-weight the shingles it shares.
    """
    return (1 + np.log(term_counts)) * (2 - np.log(doc_freqs) / np.log(max(texts, 2)))


def map_weighted_texts(
    df: DataFrame,
    block_count: int,
    texts: int,
    words: int,
    describe: Callable[[WeightedText], dict | None],
    schema: pa.Schema,
) -> DataFrame:
    """Compute shingle weights for each distinct text and map it to a row with ``describe``.

    The input has columns (``block``, ``doc_id``, ``text``). Identical texts must share a block and
    are deduplicated to their lowest ID. ``texts`` is the number of distinct texts. ``words`` is the
    shingle size in words; a shorter text forms a single shingle.
    """
    route = Route.between(block_count)

    def build_requests(block: pa.Table) -> pa.Table:
        _, hashes, _, indices, _ = _count_shingles(block, words)
        counts = np.bincount(indices, minlength=len(hashes))
        return route.ask(block["block"][0].as_py(), hashes, counts)

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, hashes, doc_indices, indices, counts = _count_shingles(block, words)
        if not len(hashes):
            return schema.empty_table()
        doc_freqs = decode_totals(responses)
        columns = (
            hashes[indices],
            tf_idf(counts, doc_freqs[indices], texts),
            doc_freqs[indices],
        )
        offsets = np.searchsorted(doc_indices, np.arange(1, len(doc_ids)))
        weighted = map(
            WeightedText, doc_ids, *(np.split(column, offsets) for column in columns)
        )
        rows = (describe(text) for text in weighted if len(text.shingles))
        return pa.Table.from_pylist([row for row in rows if row], schema)

    requests_df = df.groupBy("block").applyInArrow(
        build_requests, from_arrow_schema(REQUEST_SCHEMA)
    )
    cogrouped = df.groupBy("block").cogroup(
        serve_count_requests(requests_df, route).groupBy("asker")
    )
    return cogrouped.applyInArrow(map_block, from_arrow_schema(schema))


def _count_shingles(block: pa.Table, shingle_size: int) -> tuple:
    """Build a sparse matrix of shingle counts for a block's distinct texts.

    Returns the document IDs, the sorted distinct hashes, and each entry's document index, hash
    index and count, ordered by document and hash.
    """
    distinct_texts = block.group_by("text", use_threads=False).aggregate(
        [("doc_id", "min")]
    )
    words, doc_indices = split_words(distinct_texts["text"].combine_chunks())
    word_hashes = hash_words(words)
    lengths = np.bincount(doc_indices)
    remaining = np.cumsum(lengths)[doc_indices] - np.arange(len(doc_indices))
    shingles = word_hashes.copy()
    for offset in range(1, shingle_size):
        shingles *= _ODD_MULTIPLIER
        shingles[:-offset] += word_hashes[offset:] * (remaining[:-offset] > offset)
    is_start = (remaining >= shingle_size) | (remaining == lengths[doc_indices])
    hashes, indices = np.unique(splitmix64(shingles[is_start]), return_inverse=True)
    keys, counts = np.unique(doc_indices[is_start] << 32 | indices, return_counts=True)
    return (
        distinct_texts["doc_id_min"].to_pylist(),
        hashes,
        keys >> 32,
        keys % 2**32,
        counts,
    )
