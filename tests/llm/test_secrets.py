"""Tests for rule-based secret detection and Markov-model detection of random tokens.

All credentials in this file are fake.
"""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from riskloom.llm.secret_model import RandomnessModel, labelled_samples
from riskloom.llm.secret_scan import RULE_KINDS, find_secrets, mask_secrets
from tests.llm.corpus import collect_sorted, make_documents, prose, table
from tests.support import get_physical_plan

HEX = "0123456789abcdef01234567"
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
RANDOM_TOKEN = "q7Zx9KvB2mWp4RtY8nLc3HsJ"
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "secret'",
        "=",
        ": ",
        ' = "',
        " ",
        "\n",
        "😀",
        "é",
    ),
    *("abc", "abcdef", HEX, HEX[1:], ACCESS_KEY, ACCESS_KEY[:-1], "AKIA"),
]


def reference_scan(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    matches_by_rule = [
        [
            m
            for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 6
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    spans = [
        (kind, *m.span())
        for kind, matches in zip(RULE_KINDS, matches_by_rule)
        for m in matches
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(spark, [None, "", *map(prose, range(200))])
    return RandomnessModel.fit(labelled_samples(docs))


def collect_secret_spans(spark, model, texts) -> list[list[tuple]]:
    rows = collect_sorted(find_secrets(make_documents(spark, texts), model))
    return [[(s["kind"], s["start"], s["end"]) for s in row["secrets"]] for row in rows]


def test_rule_spans_match_reference_scan(spark, model):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(300)]
    texts += [None, "", texts[0], "token=token=abcdef", f"é token={HEX} " * 5000]
    actual = [
        [s for s in spans if s[0] in RULE_KINDS]
        for spans in collect_secret_spans(spark, model, texts)
    ]
    assert actual == [reference_scan(text or "") for text in texts]


def test_model_detects_held_out_random_tokens_and_ignores_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_letters,
    ]
    random_tokens = [
        "".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 50
    ]
    non_secrets = [
        "getQuarterlyRevenueSummary",
        "MAXIMUM_RETRY_ATTEMPTS_EXCEEDED",
        "internationalization_helpers_v2",
        "usr/share/documentation/examples",
        "release-candidate-2024-11-05",
        "4111111111111111",
        "-" * 40,
        "x" * 40,
        *(re.sub(r"\W", "", prose(n, 6)) for n in range(500, 550)),
    ]
    spans = collect_secret_spans(
        spark, model, [f"see {token} here" for token in random_tokens + non_secrets]
    )
    assert spans[:150].count([("random", 4, 36)]) >= 145
    assert spans[150:] == [[]] * len(non_secrets)


def test_log_ratio_reflects_labelled_samples(spark):
    rows = [("ababab", True), ("aaaé aa", False), (None, True), ("bb", None)]
    fitted_model = RandomnessModel.fit(
        table(spark, rows, "sample string, is_random boolean")
    )
    [log_ratio] = spark.range(1).select(fitted_model.log_ratio(F.lit("aab"))).first()
    aa_ratio, ab_ratio = fitted_model.log_ratios[0, :2]
    assert aa_ratio < 0 < ab_ratio and log_ratio == pytest.approx(
        aa_ratio + ab_ratio, abs=1e-3
    )


def test_masking_replaces_only_secret_values(spark, model):
    expected_by_input = {
        f'😀 token = "{HEX}", é {ACCESS_KEY}': '😀 token = "[SECRET]", é [SECRET]',
        f"{RANDOM_TOKEN} and passwd:{RANDOM_TOKEN}.x!": "[SECRET] and passwd:[SECRET]!",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    masked_df = mask_secrets(
        find_secrets(make_documents(spark, expected_by_input), model)
    )
    rows = collect_sorted(masked_df)
    assert [row["text"] for row in rows] == list(expected_by_input.values())
    assert [span["kind"] for span in rows[1]["secrets"]] == ["random", "assign"]
    assert not re.search("Python|Exchange", get_physical_plan(masked_df))


def test_find_secrets_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        collect_sorted(
            find_secrets(docs, RandomnessModel.fit(labelled_samples(docs, passages=5)))
        )
        == []
    )
