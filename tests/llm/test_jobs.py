"""Tests for the corpus jobs and pipeline on the sample tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import jobs
from riskloom.llm.vocabularies import default_path
from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.llm.test_hamming import brute_force_top_k
from tests.llm.test_near_duplicates import brute_force_duplicate_clusters
from tests.llm.test_secrets import reference_scan
from tests.support import add_rows, assert_same_rows, to_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def parametrize_with_samples(job):
    return pytest.mark.parametrize(("job", "tables"), [(job, "small_dir")])


@pytest.fixture
def joined(job_result, small_dir) -> pd.DataFrame:
    """Join each input document to its row in the job output."""
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    assert sorted(job_result["doc_id"].to_pylist()) == sorted(docs.doc_id)
    return docs.merge(job_result.to_pandas()).sort_values("doc_id")


def assign_folds(docs: pd.DataFrame, num_folds: int) -> pd.Series:
    return docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@parametrize_with_samples(jobs.archive_pages)
def test_archived_page_digests_match_html(job_result, small_dir):
    pages = pd.read_parquet(f"{small_dir}/pages.parquet")
    digests = [hashlib.sha1(html.encode()).hexdigest() for html in pages.html]
    actual = job_result.select(["page_id", "payload_digest"])
    assert_same_rows(to_tuples(actual), zip(pages.page_id.tolist(), digests))


@parametrize_with_samples(jobs.nearest_embeddings)
def test_nearest_embeddings_match_brute_force(job_result, small_dir):
    vectors = pd.read_parquet(f"{small_dir}/embeddings.parquet").sort_values("vec_id")
    ids = vectors.vec_id.tolist()
    codes = np.packbits(np.stack(vectors.embedding) > 0, axis=1)
    expected = [
        (query_id, rank, ids[row], distance)
        for query_id, code in zip(ids, codes)
        if query_id % 100 == 0
        for rank, (row, distance) in enumerate(
            brute_force_top_k(codes, code, 10), start=1
        )
    ]
    assert_same_rows(to_tuples(job_result), expected)


@parametrize_with_samples(jobs.encode_documents)
def test_document_encoding_is_lossless_with_dropout(joined):
    assert joined.lossless.all() and joined.n_skipped.sum() > 0


@parametrize_with_samples(jobs.document_languages)
def test_held_out_language_accuracy(joined):
    assert (joined.held_out == (assign_folds(joined, 3) == 1)).all()
    assert (joined.lang_pred == joined.lang)[joined.held_out].mean() >= 0.97


@parametrize_with_samples(jobs.document_quality)
def test_held_out_quality_accuracy(joined, small_dir):
    assert (joined.held_out == (assign_folds(joined, 4) == 2)).all()
    assert (joined.predicted == (joined.score >= 0.7)).all()
    labelled = joined[joined.held_out].merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    assert (labelled.predicted == labelled.quality).mean() >= 0.9


@parametrize_with_samples(jobs.training_mix)
def test_training_mix_halves_tokens_and_rebalances_languages(joined):
    expected_tokens = (joined.n_tokens * joined.probability).groupby(joined.lang).sum()
    input_tokens = joined.n_tokens.groupby(joined.lang).sum()
    assert expected_tokens.sum() == pytest.approx(input_tokens.sum() / 2, rel=0.01)
    assert (
        expected_tokens.max() / expected_tokens.sum()
        < input_tokens.max() / input_tokens.sum()
    )


@parametrize_with_samples(jobs.document_token_counts)
def test_token_counts_match_tokenizer(joined):
    tokenizer = Tokenizer.from_file(default_path(jobs.BYTE_TOKENIZER))
    assert joined.n_tokens.tolist() == [
        len(tokenizer.encode(text)) for text in joined.text
    ]
    assert joined.n_bytes.tolist() == [len(text.encode()) for text in joined.text]
    assert (joined.over_limit == (joined.n_tokens > 1024)).all()


@parametrize_with_samples(jobs.document_secrets)
def test_secret_digests_match_reference_scan(joined):
    serialized_spans = [
        ",".join(":".join(map(str, s)) for s in reference_scan(text))
        for text in joined.text
    ]
    assert joined.base_sha256.tolist() == [
        hashlib.sha256(s.encode()).hexdigest() for s in serialized_spans
    ]
    assert joined.n_hex.tolist() == [spans.count("hex") for spans in serialized_spans]


@parametrize_with_samples(jobs.near_duplicate_documents)
def test_duplicate_clusters_match_brute_force(joined):
    expected = joined.doc_id.to_numpy()[
        brute_force_duplicate_clusters(joined.text.tolist())
    ]
    assert joined.class_id.tolist() == expected.tolist()


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {n: prose(n, 120) for n in range(200)}
    # The password is a dummy test value.
    edge_cases = {
        200: None,
        201: "",
        202: "12 34",
        203: clean_texts[1],
        204: f"{clean_texts[2]} extra",
    }
    edge_cases[205] = f"{prose(205)} password=hunter2hunter2"
    edge_cases[206] = "".join(prose(206, 30_000).split())
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": None if n == 7 else "north",
            "source": None if n % 5 == 0 else "hot",
            "n_chars": text and len(text) or None,
            "score": "mine",
            "topic": "mine",
        }
        for n, text in [*clean_texts.items(), *edge_cases.items(), (3, clean_texts[3])]
    ]
    add_rows(tmp_path, "documents", pa.Table.from_pylist(rows))
    encoded = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).toPandas()
    filtered, deduplicated, redacted, mixed = (
        pd.read_parquet(tmp_path / "out" / name).set_index("doc_id").sort_index()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        set(filtered.index) == {*clean_texts, 203, 204, 205, 206}
        and filtered.lang[7] == "north"
    )
    assert (
        deduplicated.index.tolist()
        == redacted.index.tolist()
        == [*clean_texts, 205, 206]
    )
    assert redacted.text[205].endswith(" password=[SECRET]")
    assert redacted.drop(205).equals(deduplicated.drop(205))
    assert (redacted.n_chars == redacted.text.str.len()).all()
    assert mixed.equals(redacted.loc[mixed.index]) and 60 < len(mixed) < 150
    assert mixed.source.isna().mean() > 1.3 * redacted.source.isna().mean()
    assert sorted(encoded.doc_id) == mixed.index.tolist() and encoded.lossless.all()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_tables_and_null_rows(spark, small_dir, name, stage):
    for rows in ([], [(None,) * 5, (1, None, None, None, None)]):
        result_df = stage(
            spark,
            with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)),
            small_dir,
        )
        assert len(result_df.collect()) <= len(rows)
        assert (
            name == "sentencepiece"
            or result_df.dtypes == table(spark, [], DOCUMENTS_SCHEMA).dtypes
        )
