"""Tests for Merkle tree root equality, edit detection and similarity."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm.merkle import changed_paragraphs, tree_similarity, merkle_tree
from tests.llm.corpus import collect_sorted, table, with_conflicting_columns
from tests.support import get_physical_plan

LINES = [f"paragraph {n} 😀" for n in range(200)]
TEXT = "\n".join(LINES)


def reference_merkle_root(text: str) -> str:
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in text.split("\n"):
        sections[-1] += (leaf_hash := hash_node("paragraph", line))
        if not line or leaf_hash[0] in "01":
            sections.append("")
    return hash_node(
        "document",
        "".join(hash_node("section", section) for section in sections if section),
    )


def compare_pairs(spark, pairs) -> list[dict]:
    pairs_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n long, a string, b string",
    )
    old, new = F.col("old"), F.col("new")
    result_df = (
        with_conflicting_columns(pairs_df)
        .withColumns({"old": merkle_tree(F.col("a")), "new": merkle_tree(F.col("b"))})
        .withColumns(
            {
                "edits": changed_paragraphs(new, old),
                "likeness": tree_similarity(old, new),
            }
        )
    )
    assert not re.search("Python|Exchange", get_physical_plan(result_df))
    return collect_sorted(result_df, "n")


def get_edited_lines(row: dict) -> list[str]:
    return [row["b"][edit["start"] : edit["end"]] for edit in row["edits"]]


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [None, "", "\n", " ", "a", "a\n", "a\nb", "b\na", "a\n\nb", "a\r\nb", TEXT]
    for row in compare_pairs(spark, [(a, b) for a in texts for b in texts]):
        texts_equal = (row["a"] or "") == (row["b"] or "")
        assert row["old"]["root"] == reference_merkle_root(row["a"] or "")
        assert (
            (row["old"]["root"] == row["new"]["root"])
            == (row["likeness"] == 1)
            == texts_equal
        )
        assert 0 <= row["likeness"] <= 1


def test_locates_edits_and_preserves_other_section_hashes(spark):
    edited = "\n".join(["new start", *LINES[:90], "rewritten é", *LINES[91:]])
    [row] = compare_pairs(spark, [(TEXT, edited)])
    assert get_edited_lines(row) == ["new start", "rewritten é"]
    old_hashes, new_hashes = (
        {section["hash"] for section in row[side]["sections"]}
        for side in ("old", "new")
    )
    assert len(old_hashes) > 15 and len(new_hashes - old_hashes) <= 4


def test_handles_duplicated_and_reordered_paragraphs(spark):
    duplicated, reordered, unrelated = compare_pairs(
        spark, [("aa\nbbb", "aa\nbbb\naa\naa"), ("aa\nbbb", "bbb\naa"), ("aa", "bb")]
    )
    assert [(edit["start"], edit["end"]) for edit in duplicated["edits"]] == [
        (7, 9),
        (10, 12),
    ]
    assert duplicated["likeness"] == pytest.approx(2 * 5 / (5 + 9 + 1))
    assert reordered["edits"] == [] and unrelated["likeness"] == 0


def test_similarity_counts_unchanged_phrases_in_edited_paragraph(spark):
    unpunctuated = "".join(f"{n:04}" for n in range(64))
    pairs = [
        ("One. Two! Three?", "One. Six! Three?"),
        ("一😀。二二。", "一😀。三三。"),
        (unpunctuated, unpunctuated[:128] + "x" * 128),
        ("Go.Go.Go.", "Go."),
        ("One.Two.", "One.\nTwo."),
    ]
    rows = compare_pairs(spark, pairs)
    expected = [22 / 33, 6 / 13, 256 / 513, 6 / 13, 16 / 17]
    assert [row["likeness"] for row in rows] == pytest.approx(expected)
    assert get_edited_lines(rows[0]) == ["One. Six! Three?"]


def test_phrases_split_on_ascii_and_fullwidth_punctuation(spark):
    # Synthetic test data: random mixes of letters, punctuation and unusual line separators.
    rng = random.Random(3)
    fragments = [
        "x" * 31,
        "é" * 64,
        "😀" * 33,
        "字",
        " ",
        "\r",
        "\u2028",
        "\n",
        *".!?。！？",
    ]
    random_texts = ["".join(rng.choices(fragments, k=12)) for _ in range(200)]
    texts = [None, "", "." * 50_000, "a" + "。!" * 50_000, "？" * 50_000, *random_texts]
    phrase_pattern = re.compile("[^.!?。！？]{1,64}[.!?。！？]*|[.!?。！？]+")
    for row in compare_pairs(spark, [(text, "") for text in texts]):
        leaves = [
            leaf for section in row["old"]["sections"] for leaf in section["paragraphs"]
        ]
        for leaf, line in zip(leaves, (row["a"] or "").split("\n"), strict=True):
            assert [phrase["size"] for phrase in leaf["phrases"]] == [
                *map(len, phrase_pattern.findall(line))
            ]


def test_regex_character_classes_contain_no_fullwidth_punctuation(spark):
    plan = get_physical_plan(
        spark.range(1).select(merkle_tree(F.col("id").cast("string")))
    )
    assert "regexp_extract_all" in plan
    assert not re.search(r"\[\^?[.!?]*[。！？]", plan)


def test_similarity_counts_shared_phrases_with_and_without_duplicates(spark):
    rng = random.Random(5)
    phrases = [f"{'w' * n}." for n in range(1, 13)]
    pairs = [
        [rng.choices(phrases, k=rng.randint(0, 7)) for _ in "ab"] for _ in range(300)
    ]
    texts = [
        ["".join(p + rng.choice(["", "\n"]) for p in side) for side in pair]
        for pair in pairs
    ]
    for (a, b), row in zip(pairs, compare_pairs(spark, texts), strict=True):
        shared_chars = sum(map(len, (Counter(a) & Counter(b)).elements()))
        dice_score = 2 * shared_chars / (len("".join(a + b)) + 1)
        assert row["likeness"] == (1 if row["a"] == row["b"] else dice_score)
        added_lines = Counter(row["b"].split("\n")) - Counter(row["a"].split("\n"))
        assert Counter(get_edited_lines(row)) == added_lines
        assert row["edits"] == sorted(row["edits"], key=lambda edit: edit["start"])


def test_null_tree_returns_null_similarity_and_no_changes(spark):
    df = table(
        spark, [("a", None), (None, "a"), ("a.a.\n\n\n", None)], "a string, b string"
    )
    trees_df = df.select(
        *(F.when(F.isnotnull(c), merkle_tree(F.col(c))).alias(c) for c in "ab")
    )
    result_df = trees_df.select(
        tree_similarity(trees_df.a, trees_df.b),
        changed_paragraphs(trees_df.a, trees_df.b),
    )
    assert result_df.collect() == [(None, [])] * 3


def test_hash_overlap_is_checked_before_sorting(spark):
    trees_df = spark.range(1).select(
        merkle_tree(F.col("id").cast("string")).alias("tree")
    )
    plan = get_physical_plan(
        trees_df.select(changed_paragraphs(trees_df.tree, merkle_tree(F.lit("a"))))
    )
    assert (
        plan.index("arrays_overlap") < plan.index("sort_array")
        and "map_zip_with" in plan
    )


def test_locates_edits_in_text_with_many_paragraphs(spark):
    lines = [str(n) for n in range(30_000)]
    edited = [line if n % 3 else f"{line}!" for n, line in enumerate(lines)]
    [row] = compare_pairs(spark, [("\n".join(lines), "\n".join(edited))])
    assert get_edited_lines(row) == edited[::3]


def test_handles_empty_table(spark):
    assert compare_pairs(spark, []) == []
