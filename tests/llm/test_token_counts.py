"""Tests that chunked tokenization exactly matches tokenizing the full text."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.jobs import BYTE_TOKENIZER
from riskloom.llm.token_counts import ByteVocabulary, OverlapEncoder, count_tokens
from riskloom.llm.vocabularies import default_path, read_vocabulary
from tests.llm.corpus import collect_sorted, make_documents, prose

FRAGMENTS = [
    *(
        " ",
        "   ",
        "\n",
        "\r\n",
        " ",
        "\x1c",
        "\x00",
        "'",
        "'re",
        "'ll",
        "s",
        "the",
        "1234",
    ),
    *("!?", "é", "é", "😀", "日本語", "。", "<|endoftext|>", "<|endof", "a" * 20),
]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(default_path(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.parse(Path(default_path(BYTE_TOKENIZER)).read_bytes())


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return [OverlapEncoder(vocabulary, *sizes) for sizes in [(1, 1), (7, 3), (20, 20)]]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map("".join)
)
def test_chunked_encoding_matches_full_text_encoding(encoders, whole, text):
    for encoder in encoders:
        assert np.concatenate(
            [ids for ids, _ in encoder.stretches(text)]
        ).tolist() == whole(text)


def test_count_tokens_handles_edge_cases_and_long_texts(spark, vocabulary, whole):
    texts = [
        None,
        "",
        "a <|endoftext|>",
        prose(1, 60_000),
        "ab" * 50_000 + " end",
        " " * 70_000,
    ]
    texts.append(texts[2])
    rows = collect_sorted(
        count_tokens(make_documents(spark, texts), vocabulary, with_ids=True)
    )
    assert [row["token_ids"] for row in rows] == list(map(whole, texts))
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in rows)
    assert rows[3]["n_chunks"] > 20 and rows[3]["n_widenings"] == 0
    assert rows[4]["n_widenings"] > 5


def test_count_tokens_handles_empty_input(spark, vocabulary):
    assert collect_sorted(count_tokens(make_documents(spark, []), vocabulary)) == []


def test_rejects_tokenizer_that_modifies_text(spark):
    tokenizer_file = read_vocabulary(
        spark, Path(default_path("word_bpe_49k.json")).as_uri()
    )
    with pytest.raises(ValueError, match="keeps text as it is"):
        ByteVocabulary.parse(tokenizer_file)
