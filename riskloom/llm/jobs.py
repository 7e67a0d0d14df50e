"""Corpus jobs. Each takes a Spark session and a data directory and runs one operator on a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.capture_index import build_index
from riskloom.llm.hamming import nearest_codes, sign_code
from riskloom.llm.language import fit_languages, identify_language
from riskloom.llm.mixing import MARGINS, mix_documents, with_tokens_and_topic
from riskloom.llm.near_duplicates import duplicate_classes
from riskloom.llm.pieces import PieceModel, encode_pieces
from riskloom.llm.quality import fit_quality, score_quality
from riskloom.llm.secret_model import RandomnessModel, labelled_samples
from riskloom.llm.secret_scan import RULE_KINDS, find_secrets
from riskloom.llm.token_counts import ByteVocabulary, count_tokens
from riskloom.llm.vocabularies import default_path, read_vocabulary
from riskloom.llm.warc import write_archives
from riskloom.sources.tables import read_table, write_table
from riskloom.sources.workspace import resolve_output_dir, materialize

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crawled_at: str | None = None,
) -> DataFrame:
    """Write all pages to WARC files, read them back and index them by URL key and capture time.

    Writes ``archives``, ``manifest`` and ``index``, and returns the index without the record
    location columns. ``crawled_at`` is used for all pages if there is no ``fetched_at`` column.
    """
    pages = read_table(spark, data_dir, "pages")
    if "fetched_at" not in pages.columns:
        pages = pages.withColumn("fetched_at", F.lit(crawled_at))
    job_dir = resolve_output_dir(spark, "archive_pages", output_dir)
    index_df = write_table(
        build_index(write_archives(pages, job_dir)), f"{job_dir}/index"
    )
    return index_df.drop("file", "offset", "length")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Run exact k-NN over embedding sign codes for each id divisible by ``query_every``."""
    codes = read_table(spark, data_dir, "embeddings").withColumn(
        "code", sign_code("embedding")
    )
    return nearest_codes(codes, codes.filter(F.col("vec_id") % query_every == 0), k)


def encode_documents(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    dropout: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Encode documents as SentencePiece ids with BPE-dropout, verified by a round-trip decode."""
    model = PieceModel.parse(
        read_vocabulary(spark, model_path or default_path(PIECE_MODEL))
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model, dropout=dropout, seed=seed).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = fit_languages(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.7,
    max_examples: int = 10_000,
) -> DataFrame:
    """Score each document's quality, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = score_quality(
        docs, fit_quality(docs, labels, max_examples=max_examples)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def training_mix(
    spark: SparkSession,
    data_dir: str,
    token_share: float = 0.5,
    temperature: float = 2.0,
) -> DataFrame:
    """Assign sampling probabilities and flags that rebalance sources, languages and topics."""
    annotated_df = with_tokens_and_topic(read_table(spark, data_dir, "documents"))
    token_counts_df = materialize(annotated_df.select("doc_id", *MARGINS, "n_tokens"))
    return mix_documents(
        token_counts_df, token_share=token_share, temperature=temperature
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length ``limit``."""
    tokenizer_data = read_vocabulary(
        spark, tokenizer_path or default_path(BYTE_TOKENIZER)
    )
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, ByteVocabulary.parse(tokenizer_data)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "n_chunks",
        "n_widenings",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest of rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, RandomnessModel.fit(labelled_samples(docs))).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
