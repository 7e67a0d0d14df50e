"""Helpers for building small test corpora. All text is synthetic, generated from syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.workspace import create_local_dataframe

SYLLABLES = {
    "north": ["th", "er", "on", "an", "ing", "wh", "st", "ly", "ea", "nd"],
    "south": ["ción", "os", "ar", "que", "ñ", "do", "mi", "ra", "ez", "ja"],
    "east": ["ка", "ло", "ми", "ст", "ны", "ов", "ре", "ть", "да", "жи"],
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score Lang_Pred label digest size node block bucket root probability sampled topic n_tokens"
    " secrets content original date shard rank distance piece_ids key class_id"
).split()


def prose(seed: int, words: int = 80, language: str = "north") -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [", ", ". ", ".\n"]
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(words)
    )
    return "".join(
        "".join(word) + rng.choice(separators) for word in word_syllables
    ).strip()


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to at most two partitions."""
    return create_local_dataframe(spark, rows, schema).coalesce(2)


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with IDs from 0 and extra columns with conflicting names."""
    return with_conflicting_columns(
        table(spark, enumerate(texts), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns that collide with operator columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``sort_key``."""
    return df.toArrow().sort_by(sort_key).to_pylist()
