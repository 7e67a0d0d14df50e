"""Tests that encoding matches SentencePiece without dropout, and varies but round-trips with it."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskloom.llm import pieces
from riskloom.llm.jobs import PIECE_MODEL
from riskloom.llm.pieces import PieceModel, decode_pieces, encode_pieces
from riskloom.llm.vocabularies import default_path
from tests.llm.corpus import collect_sorted, make_documents, prose, table

TEXTS = [
    "",
    " ",
    "  Hello  world\n\t1234 <s> \x00 😀 日本語のテキスト ",
    " " * 200,
    "a" * 300,
    "thereinthe" * 40,
    *(prose(1, 300, language) for language in ("north", "south", "east")),
]
EDGE_CASE_TEXTS = st.lists(st.text("the ring▁é\n😀=") | st.text(), max_size=5)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel.parse(Path(default_path(PIECE_MODEL)).read_bytes())


def encode(model, texts, dropout, key=0):
    return model.encode(texts, np.full(len(texts), key, np.uint64), dropout)[0]


def test_encoding_without_dropout_matches_sentencepiece(model, library):
    assert encode(model, TEXTS, 0).to_pylist() == library.encode(TEXTS)


@settings(database=None, deadline=None, max_examples=60)
@given(EDGE_CASE_TEXTS, st.sampled_from([0, 0.1, 0.5, 1]))
def test_decoding_is_lossless(model, texts, dropout):
    assert model.decode(encode(model, texts, dropout)) == texts


def test_encodings_vary_by_key_and_decode_with_sentencepiece(model, library):
    variants = [encode(model, TEXTS, 0.1, key << 40).to_pylist() for key in range(5)]
    assert len({str(variant) for variant in variants}) == 5
    assert all(
        [library.decode(ids) for ids in variant] == TEXTS for variant in variants
    )


def test_merges_are_skipped_at_dropout_rate(model):
    text = prose(2, 5000)
    ids, [num_skipped] = model.encode([text], np.ones(1, np.uint64), 0.2)
    num_merges = len(text) + 1 - len(ids[0])
    assert num_skipped / (num_skipped + num_merges) == pytest.approx(0.2, abs=0.01)
    assert len(encode(model, [text], 1)[0]) == len(text) + 1


def test_heap_and_batched_encodings_match(model, monkeypatch):
    batched = encode(model, TEXTS, 0.3, key=7)
    monkeypatch.setattr(pieces, "_WIDTHS", (1,))
    assert encode(model, TEXTS, 0.3, key=7) == batched


def test_round_trip_is_independent_of_partitioning(spark, model):
    texts = [*TEXTS, None, "▁ mark", prose(3, 250_000)]
    docs_df = make_documents(spark, texts)
    rows = collect_sorted(
        decode_pieces(
            encode_pieces(docs_df.union(docs_df.repartition(3)), model), model
        )
    )
    assert rows[::2] == rows[1::2]
    assert [row["decoded"] for row in rows[::2]] == [text or "" for text in texts]
    assert all(
        row["lossless"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )
    assert rows[0]["a.b c"] == rows[0]["key"] == "mine"


def test_handles_null_ids_and_empty_tables(spark, model):
    piece_ids_df = table(
        spark, [(0, None), (1, [1, None, 2])], "doc_id long, piece_ids array<int>"
    )
    assert [
        row["decoded"] for row in collect_sorted(decode_pieces(piece_ids_df, model))
    ] == ["", ""]
    assert collect_sorted(encode_pieces(make_documents(spark, []), model)) == []
