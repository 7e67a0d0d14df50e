"""Five-stage pipeline that converts raw documents to SentencePiece ids for training.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
but the last return the columns of the documents table. Extra columns are dropped, and every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.jobs import PIECE_MODEL
from riskloom.llm.language import (
    fit_languages,
    identify_language,
    filter_known_languages,
)
from riskloom.llm.mixing import mix_documents, with_tokens_and_topic
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.pieces import PieceModel, encode_pieces
from riskloom.llm.secret_model import RandomnessModel, labelled_samples
from riskloom.llm.secret_scan import find_secrets, mask_secrets
from riskloom.llm.vocabularies import default_path, read_vocabulary
from riskloom.sources.tables import read_table, write_table
from riskloom.sources.workspace import resolve_output_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    A null ``lang`` is filled with the predicted language.
    """
    known_df = filter_known_languages(identify_language(docs, fit_languages(docs)))
    return known_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Rows with a null id are dropped, and identical rows are kept only once.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. No documents are dropped."""
    masked_df = mask_secrets(
        find_secrets(docs, RandomnessModel.fit(labelled_samples(docs)))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half of the tokens to better balance sources, languages and topics.

    A null source or language is treated as a separate group.
    """
    return (
        mix_documents(with_tokens_and_topic(docs))
        .filter("sampled")
        .select(DOCUMENT_COLUMNS)
    )


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its piece ids, using merge dropout. Null text yields no ids."""
    model = PieceModel.parse(read_vocabulary(spark, default_path(PIECE_MODEL)))
    return encode_pieces(docs.select(DOCUMENT_COLUMNS), model).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", balance_sources),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, writing each output under its stage name."""
    output_root = resolve_output_dir(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
