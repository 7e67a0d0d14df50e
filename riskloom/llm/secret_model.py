"""Character-level Markov models that tell random strings from identifiers by likelihood ratio."""

import json
import string
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import bind
from riskloom.llm.sampling import bounded_sample, uniform

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/_-",
)
ALPHABET = "".join(_CHARACTER_CLASSES)
ALPHABET_PATTERN = "[A-Za-z0-9+/_-]"

# Interpolation weight for character-class transitions, so that a word with unseen bigrams is not
# scored as random.
_BACKOFF = 0.2

# Common programming terms, to cover identifiers that are missing from a prose corpus.
_CODE_WORDS = """
    abstract account address application array async authentication backup buffer build cache
    callback change check child class client column command config connection context controller
    count create current customer data database debug default delete description directory display
    document download element enable error event exception execute export factory field file filter
    format function get global group handler header identifier image implementation import index
    input instance interface item java job json key keyboard layout length library list load local
    lookup manager map max message method model module name network next number object offset option
    output package page parameter path payment pixel policy process project property provider proxy
    public query queue read request response result row schema search select sequence server service
    session set settings size source start status stream string style subject symbol system table
    task test text thread time type update user utils validate value version view window write
"""

# ASCII separators and table borders found in plain text.
_SEPARATOR_LINES = "+--------+--------+-+-+-________////////++++++++"

_PASSAGE_CHARS = 160


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random strings versus ordinary identifiers.

    ``log_ratios[a, b]`` is the log ratio, in nats, for character b following character a.
    """

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> Self:
        """Fit the model by counting character transitions in (``sample``, ``is_random``) rows.

        Rows with nulls and characters outside the alphabet are ignored. At most two counts per
        bigram are collected to the driver. With no samples, all characters are equally likely.
        """
        transitions = samples.dropna(subset=["sample", "is_random"]).select(
            F.col("is_random").cast("int"),
            F.explode(_transitions(F.col("sample"))).alias("step"),
        )
        counts = np.zeros((2, len(ALPHABET) ** 2))
        for is_random, transition, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random, transition] = count
        identifier_probs, random_probs = map(
            _smooth_transitions, counts.reshape(2, len(ALPHABET), -1)
        )
        log_ratios = np.log(random_probs / identifier_probs)
        # Repeated characters such as "xxxxxxxx" are rare in identifiers but do not imply randomness.
        np.fill_diagonal(log_ratios, np.minimum(log_ratios.diagonal(), 0))
        return cls(log_ratios)

    def log_ratio(self, token: Column) -> Column:
        """Return the token's total log-likelihood ratio; positive values suggest it is random."""
        lookup = F.from_json(
            F.lit(json.dumps(self.log_ratios.round(4).ravel().tolist())),
            "array<double>",
        )
        return F.aggregate(
            _transitions(token), F.lit(0.0), lambda acc, index: acc + lookup[index]
        )


def labelled_samples(
    docs: DataFrame, text_col: str = "text", passages: int = 1000, seed: int = 42
) -> DataFrame:
    """Generate synthetic training rows (``sample``, ``is_random``) for an unlabelled corpus.

    Negative samples are words formatted in common identifier styles. The words come from up to
    ``passages`` short corpus passages and from ``passages`` random lists of programming terms.
    Positive samples are hashes in common secret key encodings.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    max_offset = F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(0))
    offset = (uniform(seed + 1, "text") * max_offset).cast("int")
    passage = F.lower(F.substring("text", offset + 1, _PASSAGE_CHARS))
    corpus_words = bounded_sample(
        texts.select(passage.alias("text")), "text", passages, seed
    ).select(F.regexp_extract_all(passage, F.lit("[a-z]{2,}"), 0).alias("words"))
    sample_ids = docs.sparkSession.range(passages, numPartitions=4)
    terms = F.split(F.lit(" ".join(_CODE_WORDS.split())), " ")
    sampled_terms = F.transform(
        F.sequence(F.lit(1), F.lit(20)),
        lambda n: terms[(uniform(seed, "id", n) * F.size(terms)).cast("int")],
    )
    words = corpus_words.union(sample_ids.select(sampled_terms))
    identifier_samples = words.select(
        F.explode(_identifiers(F.col("words"))).alias("sample")
    )
    digest = F.sha2(F.concat_ws(":", F.lit(seed), "id"), 512)
    random_samples = sample_ids.select(
        F.explode(_key_encodings(digest)).alias("sample")
    )
    return identifier_samples.withColumn("is_random", F.lit(False)).union(
        random_samples.withColumn("is_random", F.lit(True))
    )


def _identifiers(words: Column) -> Column:
    number = F.abs(F.hash(words).cast("long")).cast("string")
    return F.array(
        F.array_join(words, ""),
        F.concat(
            F.array_join(F.transform(words, lambda word: F.initcap(word)), ""), number
        ),
        F.upper(F.array_join(words, "_")),
        F.lit(_SEPARATOR_LINES),
        *(F.concat_ws(separator, number, words, number, number) for separator in "_-/"),
    )


def _key_encodings(digest: Column) -> Column:
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), r"[=\s]", "")
    return F.array(
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        *(
            F.regexp_replace(base64, f"[^{charset}]", "")
            for charset in ("A-Z0-9", "a-z0-9", "A-Za-z")
        ),
    )


def _transitions(token: Column) -> Column:
    """Encode each in-alphabet character bigram as an index into the flattened transition matrix."""

    def encode_bigrams(char_ids: Column) -> Column:
        def encode_bigram(char_id: Column, position: Column) -> Column:
            prev_id = F.get(char_ids, position - 1)
            return F.when(
                (prev_id >= 0) & (char_id >= 0), prev_id * len(ALPHABET) + char_id
            )

        return F.filter(
            F.transform(char_ids, encode_bigram), lambda index: index.isNotNull()
        )

    return bind(
        F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1),
        encode_bigrams,
    )


def _smooth_transitions(counts: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities by interpolating character- and class-level models."""
    class_sizes = np.array([len(chars) for chars in _CHARACTER_CLASSES])
    membership = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    class_counts = membership.T @ counts @ membership + class_sizes
    backoff_probs = (
        membership
        @ (class_counts / class_counts.sum(axis=1, keepdims=True) / class_sizes)
        @ membership.T
    )
    char_probs = (counts + backoff_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - _BACKOFF) * char_probs + _BACKOFF * backoff_probs
