"""Tests for trigram profile scoring and language identification on held-out texts."""

from collections import Counter

import numpy as np
import pytest

from riskloom.llm.language import (
    fit_languages,
    identify_language,
    filter_known_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted,
    make_documents,
    prose,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(n, 200, language), language) for language in SYLLABLES for n in range(5)
    ]
    edge_cases = [rows[0], (None, "north"), ("", "mute"), (prose(9), None)]
    return fit_languages(
        with_conflicting_columns(table(spark, rows + edge_cases, LABELLED_SCHEMA))
    )


def test_identifies_language_of_held_out_texts(spark, model):
    expected = list(SYLLABLES) * 20
    texts = [prose(100 + n, 6 + n, language) for n, language in enumerate(expected)]
    rows = collect_sorted(identify_language(make_documents(spark, texts), model))
    assert [row["lang_pred"] for row in rows] == expected
    assert model.languages == ("east", "north", "south")


def test_score_is_cosine_similarity_of_trigram_profile(spark, model):
    def encode_letter(letter, shift):
        bits = np.unpackbits(model.space.letter(0 if letter == " " else ord(letter)))
        return np.roll(1 - 2.0 * bits, 8 * shift)

    normalized = " thering thering whan "
    trigrams = Counter(zip(normalized, normalized[1:], normalized[2:]))
    profile = sum(
        round(4 * count**0.5)
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), count in trigrams.items()
    )
    [row] = collect_sorted(
        identify_language(make_documents(spark, ["Thering, THERING 12 whan!"]), model)
    )
    similarities = model.prototypes @ profile / np.linalg.norm(profile)
    assert row["score"] == pytest.approx(similarities.max())


def test_identifies_and_filters_edge_case_texts(spark, model):
    greek = "".join(chr(0x3B1 + n * n % 23) if n % 7 else " " for n in range(400))
    long_mixed_text = prose(1, 2000, "south") + prose(2, 200_000, "east")
    texts = [None, "", "12 ?! ́", greek, "q", long_mixed_text, prose(3), prose(3)]
    predictions_df = identify_language(make_documents(spark, texts), model)
    rows = collect_sorted(predictions_df)
    assert [(row["lang_pred"], row["score"]) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3]["lang_pred"] in model.languages and rows[5]["lang_pred"] == "east"
    assert rows[6]["score"] == rows[7]["score"] and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert [
        row["doc_id"] for row in collect_sorted(filter_known_languages(predictions_df))
    ] == [4, 5, 6, 7]


def test_ties_are_broken_alphabetically(spark):
    tied_df = table(spark, [(prose(1), "b"), (prose(1), "a")], LABELLED_SCHEMA)
    predictions_df = identify_language(tied_df, fit_languages(tied_df))
    assert [row.lang_pred for row in predictions_df.collect()] == ["a", "a"]


def test_handles_empty_tables(spark, model):
    empty_model = fit_languages(table(spark, [], LABELLED_SCHEMA))
    assert (
        collect_sorted(identify_language(make_documents(spark, ["word"]), empty_model))[
            0
        ]["lang_pred"]
        == "und"
    )
    assert collect_sorted(identify_language(make_documents(spark, []), model)) == []
