"""Tests that shingle frequencies are exact for any number of hops and that fan-out is bounded."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import packed_counts
from riskloom.llm.packed_counts import MAX_FAN_OUT, Route
from riskloom.llm.shingles import map_weighted_texts
from tests.llm.corpus import collect_sorted, prose, table

NUM_BLOCKS = 23


@pytest.mark.parametrize("fan_out, hops", [(MAX_FAN_OUT, 1), (5, 2), (3, 3)])
def test_document_frequencies_match_reference_counts(spark, monkeypatch, fan_out, hops):
    monkeypatch.setattr(packed_counts, "MAX_FAN_OUT", fan_out)
    assert Route.between(NUM_BLOCKS).hops == hops
    texts = [f"everywhere {prose(n, 1 + n)}" for n in range(90)]
    # The last block's only text is whitespace, so it sends no frequency lookups.
    rows = [
        *((n % (NUM_BLOCKS - 1), n, text) for n, text in enumerate(texts)),
        (NUM_BLOCKS - 1, 99, " "),
    ]
    result_df = map_weighted_texts(
        table(spark, rows, "block int, doc_id long, text string"),
        block_count=NUM_BLOCKS,
        texts=len(rows),
        words=1,
        describe=lambda text: {
            "doc_id": text.doc_id,
            "counts": sorted(text.frequencies.tolist()),
        },
        schema=pa.schema({"doc_id": pa.int64(), "counts": pa.list_(pa.int64())}),
    )
    word_sets = [set(text.split()) for text in texts]
    doc_frequency = Counter(word for words in word_sets for word in words)
    expected = [sorted(doc_frequency[word] for word in words) for words in word_sets]
    assert [row["counts"] for row in collect_sorted(result_df)] == expected


@pytest.mark.parametrize("blocks", [1, MAX_FAN_OUT, MAX_FAN_OUT + 1, 25_000_000])
def test_fan_out_per_block_is_bounded(blocks):
    hashes = np.unique(
        np.random.default_rng(1).integers(2**64, size=50_000, dtype=np.uint64)
    )
    route = Route.between(blocks)
    ranges = route.ask(blocks - 1, hashes, np.ones(len(hashes)))["range"].to_pylist()
    assert len(ranges) <= MAX_FAN_OUT and ranges == sorted(set(ranges))
    assert 0 <= ranges[0] and ranges[-1] < route.fan_out**route.hops <= 1.1 * blocks
