"""Tests that raking (iterative proportional fitting) satisfies all target marginals at once."""

import random

import numpy as np
import pytest

from riskloom.llm.mixing import (
    allocate_budget,
    mix_documents,
    rake,
    with_tokens_and_topic,
)
from tests.llm.corpus import collect_sorted, make_documents, table

SIZES_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long, probability string"


def test_sample_matches_target_marginals(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", "hot", "rare", None, "banned"]),
            rng.choice(["en", "en", "en", None]),
            rng.choice([0, 0, 1]),
            rng.choice([None, 0, 40, 90, 300]),
            "mine",
        )
        for n in range(20_000)
    ]
    targets = {
        "source": {"hot": 2, "rare": 1, None: 1, "absent": 5},
        "lang": {"en": 3, None: 2},
    }
    mixed_df = mix_documents(
        table(spark, rows + rows[:50], SIZES_SCHEMA), targets, token_share=0.3
    )
    docs = mixed_df.fillna({"source": "-", "lang": "-", "n_tokens": 0}).toPandas()
    token_budget = 0.3 * docs.n_tokens.sum()
    topic_weights = np.sqrt(docs.groupby("topic").n_tokens.sum())
    expected_marginals = {
        "source": {"hot": 0.5, "rare": 0.25, "-": 0.25, "banned": 0},
        "lang": {"en": 0.6, "-": 0.4},
        "topic": dict(topic_weights / topic_weights.sum()),
    }
    for column, expected in expected_marginals.items():
        for weights, tolerance in ((docs.probability, 1e-6), (docs.sampled, 0.03)):
            actual = (docs.n_tokens * weights).groupby(
                docs[column]
            ).sum() / token_budget
            assert dict(actual) == pytest.approx(expected, abs=tolerance)
    assert len(docs) == 20_050 and (docs.groupby("doc_id").sampled.nunique() == 1).all()


def test_raking_preserves_odds_ratio():
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    probabilities = rake(
        np.array([400.0, 100, 100, 100]), levels, [np.array([60.0, 60])] * 2, 0.5
    )
    assert probabilities == pytest.approx([0.1, 0.2, 0.2, 0.4])


def test_allocation_is_capped_at_available_tokens_and_conflicts_are_logged(caplog):
    assert allocate_budget(np.ones(3), np.array([10.0, 35, 500]), 100).tolist() == [
        10,
        35,
        55,
    ]
    levels = np.array([0, 1])
    probabilities = rake(
        np.full(2, 100.0),
        [levels, levels],
        [np.array([90.0, 10]), np.full(2, 50.0)],
        0.5,
    )
    assert (
        (0 <= probabilities) & (probabilities <= 1)
    ).all() and "conflict" in caplog.text


def test_counts_tokens_and_assigns_topics(spark):
    texts = [
        None,
        "",
        "a few\tshort\nones ",
        "Harbour at harbour sunshine",
        "harbour " * 300_000,
    ]
    rows = collect_sorted(with_tokens_and_topic(make_documents(spark, texts)))
    assert [row["n_tokens"] for row in rows] == [0, 0, 4, 4, 300_000]
    assert [row["topic"] for row in rows[:3]] == [None] * 3
    assert rows[3]["topic"] == rows[4]["topic"] is not None


def test_handles_null_token_counts_and_empty_tables(spark):
    [row] = mix_documents(table(spark, [(None,) * 6], SIZES_SCHEMA)).collect()
    assert row.probability == 0.5
    assert mix_documents(table(spark, [], SIZES_SCHEMA)).count() == 0
