"""Tests that near-duplicate clusters match an all-pairs weighted Jaccard comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm.components import connected_components
from riskloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from riskloom.llm.weighted_minhash import consistent_samples
from tests.llm.corpus import (
    collect_sorted,
    make_documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import to_tuples


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_duplicate_clusters(texts: list[str]) -> list[int]:
    def count_shingles(text):
        words = text.lower().split()
        return Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        )

    counts_by_text = {text: count_shingles(text) for text in texts}
    doc_frequency = Counter(
        shingle for counts in counts_by_text.values() for shingle in counts
    )
    idf = {
        shingle: 2 - math.log(n, len(counts_by_text))
        for shingle, n in doc_frequency.items()
    }
    weights = {
        text: Counter(
            {shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()}
        )
        for text, counts in counts_by_text.items()
    }

    def is_near_duplicate(a, b):
        intersection = (weights[a] & weights[b]).total()
        return (
            a == b or 0 < intersection >= 0.8 * (weights[a] | weights[b]).total() - 1e-9
        )

    pairs = combinations(range(len(texts)), 2)
    return reference_connected_components(
        len(texts), [(i, j) for i, j in pairs if is_near_duplicate(texts[i], texts[j])]
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}"
    return " ".join(words)


def test_clusters_match_brute_force(spark, as_on_a_cluster):
    original = prose(1, 200)
    shared_prefix = prose(2, 70)
    revisions = [prose(3, 150)]
    for step in range(12):
        revisions.append(apply_random_edits(revisions[-1], 2, 900 + step))
    texts = [
        *[original] * 40,
        *(apply_random_edits(original, 1 + n % 7, n) for n in range(42)),
        *revisions,
        *(f"{shared_prefix} {prose(100 + n, 2 + 3 * n)}" for n in range(15)),
        *map(prose, range(200, 220)),
        *(
            "",
            "",
            " \n",
            "two words",
            "Two  WORDS",
            "two",
            "echo " * 40,
            "echo " * 45,
            None,
        ),
    ]
    random.Random(4).shuffle(texts)
    rows = collect_sorted(
        duplicate_classes(make_documents(spark, texts), block_bytes=2**13)
    )
    expected = brute_force_duplicate_clusters([text or "" for text in texts])
    assert [row["class_id"] for row in rows] == expected
    assert [row["doc_id"] for row in rows if row["is_kept"]] == sorted(set(expected))


def test_links_near_duplicates_in_same_bucket_despite_dissimilar_pivot(spark):
    # With few, short LSH bands, texts that share a passage often have only non-duplicate pivots.
    shared_prefix = prose(5, 300)
    originals = [f"{shared_prefix} {prose(300 + n, 50)}" for n in range(12)]
    texts = [*originals, *(f"{text} more" for text in originals)]
    rows = collect_sorted(
        duplicate_classes(
            make_documents(spark, texts), SimilarityConfig(bands=2, band_samples=1)
        )
    )
    assert (
        [row["class_id"] for row in rows]
        == brute_force_duplicate_clusters(texts)
        == [*range(12)] * 2
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = prose(6, 60_000)
    rows = [
        (7, long_text),
        (3, f"{long_text} end"),
        (5, "alone"),
        (5, "alone"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and [
        row["doc_id"] for row in collect_sorted(deduplicated_df)
    ] == [3, 5]


def test_handles_empty_table(spark):
    assert collect_sorted(duplicate_classes(make_documents(spark, []))) == []


@pytest.mark.parametrize("spread", [0.1, 0.5, 1.5])
def test_minhash_collision_rate_matches_weighted_jaccard(spread):
    rng = np.random.default_rng(7)
    features = np.arange(1, 601, dtype=np.uint64)
    weights_a = rng.gamma(2, size=600)
    weights_b = weights_a * np.exp(spread * rng.standard_normal(600))
    signature_a = consistent_samples(features, weights_a, 3000, seed=1)
    signature_b = consistent_samples(features[50:], weights_b[50:], 3000, seed=1)
    weights_b[:50] = 0
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.03)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = random.Random(8).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((60, n) for n in range(30, 60)),
        (70, 70),
        (30, 60),
    ]
    actual = dict(
        to_tuples(connected_components(table(spark, edges, "a long, b long")))
    )
    assert [
        actual.get(node, node) for node in range(71)
    ] == reference_connected_components(71, edges)
