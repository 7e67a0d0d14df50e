"""Tests for weighted k-NN voting and quality classification of held-out documents."""

import numpy as np
import pytest

from riskloom.llm.quality import fit_quality, score_quality, weighted_vote
from tests.llm.corpus import (
    collect_sorted,
    make_documents,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def example(n: int) -> tuple[str, int]:
    """Return a synthetic text and its quality label: 1 if clean, 0 if deliberately corrupted."""
    words = prose(n, 60 + n % 90).split(" ")
    corrupted_texts = {
        0: " ".join(f"{word}###" for word in words),
        1: " ".join(f"{word.upper()}!!" for word in words),
        2: " ".join([words[0]] * 50 + [words[1]] * 50),
    }
    return corrupted_texts.get(n % 6, " ".join(words)), int(
        n % 6 not in corrupted_texts
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(240)))
    docs_df = make_documents(spark, [*texts, None])
    edge_cases = [(0, 0), (240, 1), (5, None), (None, 1), (999, 0)]
    labels_df = with_conflicting_columns(
        table(spark, [*enumerate(labels), *edge_cases], LABELS_SCHEMA)
    )
    return fit_quality(docs_df.union(docs_df.limit(5)), labels_df, max_examples=200)


def test_classifies_held_out_documents(spark, model):
    texts, labels = zip(*map(example, range(1000, 1120)))
    rows = collect_sorted(score_quality(make_documents(spark, texts), model))
    assert [int(row["score"] >= 0.7) for row in rows] == list(labels)
    assert model.examples.shape == (200, 64)


def test_scores_edge_case_texts(spark, model):
    mostly_corrupted = prose(1, 200) + " ".join(
        f"{word}###" for word in prose(2, 150_000).split(" ")
    )
    texts = [None, "", mostly_corrupted, prose(3), prose(3), "x"]
    scores = [
        row["score"]
        for row in collect_sorted(score_quality(make_documents(spark, texts), model))
    ]
    assert scores[:2] == [0, 0] and scores[2] < 0.5 and scores[3] == scores[4] > 0.7
    assert 0 <= scores[5] <= 1


def test_votes_are_weighted_by_similarity_and_include_ties():
    similarities = (
        np.array([[9, 3, 1, 2], [5, 2, 2, 1], [4, -1, -2, -3], [0, 0, 0, 0]]) / 10
    )
    scores = weighted_vote(similarities, np.array([1.0, 0.0, 1.0, 0.0]), neighbours=2)
    assert scores == pytest.approx([0.9 / 1.2, 0.7 / 0.9, 1, 0])


def test_handles_empty_tables(spark, model):
    empty_model = fit_quality(
        make_documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        collect_sorted(
            score_quality(make_documents(spark, ["some text"]), empty_model)
        )[0]["score"]
        == 0
    )
    assert collect_sorted(score_quality(make_documents(spark, []), model)) == []
