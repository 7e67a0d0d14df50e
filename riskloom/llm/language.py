"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. A trigram is encoded by rotating its letter vectors by
position and binding (multiplying) them. Text and language profiles bundle (sum) their trigram
vectors, weighted by the square root of their counts. The predicted language is the one with the
highest cosine similarity.
"""

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.blocks import (
    annotate,
    code_points,
    sum_over_batches,
    text_blocks,
    normalize_rows,
    sanitize_text,
)
from riskloom.sources.workspace import materialize

UNDETERMINED = "und"

# Limits the size of the prototype matrix sent to every task. More labels than this raise an error.
MAX_LANGUAGES = 2000

_LETTER_BITS = 21
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class HypervectorSpace:
    """Letter hypervectors derived from a seed, supporting any script without a lookup table."""

    dimensions: int = 2048
    seed: int = 42

    def letter(self, code_point: int) -> np.ndarray:
        """Return a letter's vector as packed bits (1 means -1). Code point 0 is a word boundary."""
        digest = hashlib.shake_128(f"{self.seed}:{code_point}".encode()).digest(
            self.dimensions // 8
        )
        return np.frombuffer(digest, np.uint8)

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's vector as bits. XOR on bits is equivalent to multiplying signs."""
        shifts = _LETTER_BITS * np.arange(3)[:, None]
        points, inverse = np.unique(
            (trigrams >> shifts) % 2**_LETTER_BITS, return_inverse=True
        )
        vectors = np.stack([self.letter(point) for point in points])
        rotated = [
            np.roll(vectors, pos, 1)[idx]
            for pos, idx in enumerate(inverse.reshape(3, -1))
        ]
        return np.unpackbits(np.bitwise_xor.reduce(rotated), axis=1)

    def bundle(
        self,
        trigrams: np.ndarray,
        group_ids: np.ndarray,
        counts: np.ndarray,
        num_groups: int,
    ) -> np.ndarray:
        """Sum weighted trigram vectors per group. Entries of the same trigram should be adjacent."""
        is_new = np.diff(trigrams, prepend=-1) != 0
        unique_trigrams = trigrams[is_new]
        columns = np.cumsum(is_new) - 1
        # Integer weights sum exactly, so a text's profile does not depend on its block.
        weights = np.rint(4 * np.sqrt(counts))
        negative_sums = np.zeros((num_groups, self.dimensions))
        for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
            bits = self.bind(unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE])
            batch = slice(*np.searchsorted(columns, [start, start + len(bits)]))
            dense_weights = np.zeros((num_groups, len(bits)), np.float32)
            dense_weights[group_ids[batch], columns[batch] - start] = weights[batch]
            negative_sums += dense_weights @ bits.astype(np.float32)
        return np.bincount(group_ids, weights, num_groups)[:, None] - 2 * negative_sums


@dataclass(frozen=True)
class LanguageModel:
    """One unit-length prototype vector per language, in alphabetical order."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    space: HypervectorSpace = HypervectorSpace(),
) -> LanguageModel:
    """Fit one prototype per non-null label from all its documents, including duplicate rows.

    Trigram counts are pre-aggregated per language within each task, so only counts are shuffled.
    """

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            labels = block["label"].dictionary_encode()
            trigrams, text_ids = _extract_trigrams(block["text"].to_pylist())
            label_ids = labels.indices.to_numpy()[text_ids]
            trigrams, label_ids, counts = _count_trigrams(
                trigrams, label_ids, len(block)
            )
            label_names = labels.dictionary.take(label_ids)
            yield pa.record_batch(
                {"label": label_names, "trigram": trigrams, "count": counts}
            )

    labelled_df = docs.where(F.col(label_col).isNotNull()).select(
        sanitize_text(text_col).alias("text"),
        F.col(label_col).cast("string").alias("label"),
    )
    counts_df = labelled_df.mapInArrow(
        count_by_label, "label string, trigram long, count long"
    )
    totals_df = materialize(
        counts_df.groupBy("label", "trigram").agg(F.sum("count").alias("count"))
    )
    label_rows = totals_df.select("label").distinct().take(MAX_LANGUAGES + 1)
    languages = sorted(row.label for row in label_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} different values")

    def bundle_batch(batch: pa.RecordBatch) -> np.ndarray:
        label_ids = pd.Index(languages).get_indexer(batch["label"].to_pylist())
        trigrams = batch["trigram"].to_numpy()
        counts = batch["count"].to_numpy()
        return space.bundle(trigrams, label_ids, counts, len(languages))

    prototypes = sum_over_batches(
        totals_df, bundle_batch, len(languages), space.dimensions
    )
    return LanguageModel(space, tuple(languages), normalize_rows(prototypes))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` (0 to 1) and the text's ``n_trigrams``.

    Texts are not truncated, and identical texts get identical results. The prediction is ``und``
    with score 0 if the text is null or has no letters, or if the model has no languages. Ties are
    broken alphabetically.
    """
    labels = np.array([*model.languages, UNDETERMINED], dtype=object)

    def classify(block: pa.RecordBatch) -> tuple:
        texts = block["text"].to_pylist()
        trigrams, text_ids = _extract_trigrams(texts)
        profiles = model.space.bundle(
            *_count_trigrams(trigrams, text_ids, len(texts)), len(texts)
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        cosines = (normalize_rows(profiles) @ model.prototypes.T).round(9)
        best_idx = np.column_stack(
            [cosines, np.where(has_letter, -np.inf, np.inf)]
        ).argmax(axis=1)
        scores = cosines.max(axis=1, initial=0) * has_letter
        return labels[best_idx], scores, np.bincount(text_ids, minlength=len(texts))

    schema = "lang_pred string, score double, n_trigrams long"
    return annotate(docs, schema, lambda: classify, text=sanitize_text(text_col))


def filter_known_languages(
    predictions_df: DataFrame, min_score: float = 0.08, min_trigrams: int = 40
) -> DataFrame:
    """Drop ``und`` and low-scoring rows from the output of ``identify_language``.

    The default ``min_score`` is roughly chance level. Texts with fewer than ``min_trigrams``
    trigrams score low in any language, so they are exempt from the score threshold.
    """
    is_unknown = (F.col("score") < min_score) & (F.col("n_trigrams") >= min_trigrams)
    return predictions_df.where((F.col("lang_pred") != UNDETERMINED) & ~is_unknown)


def _extract_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return bit-packed trigrams of lowercase letters and word boundaries, with text indices."""
    points, offsets = code_points([f" {text} " for text in texts])
    lowercase_lookup = np.bincount(points)
    for point in np.flatnonzero(lowercase_lookup):
        is_letter = unicodedata.category(chr(point))[0] in "LM"
        lowercase_lookup[point] = ord(chr(point).lower()[0]) if is_letter else 0
    letters = lowercase_lookup[points]
    is_letter = letters != 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    letters = letters[keep_mask]
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[
        keep_mask
    ]
    packed = (
        (letters[:-2] << 2 * _LETTER_BITS)
        | (letters[1:-1] << _LETTER_BITS)
        | letters[2:]
    )
    within_text = text_ids[:-2] == text_ids[2:]
    return packed[within_text], text_ids[2:][within_text]


def _count_trigrams(
    trigrams: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> tuple[np.ndarray, ...]:
    """Count each distinct (trigram, group id) pair, keeping pairs of the same trigram adjacent."""
    codes, unique_trigrams = pd.factorize(trigrams, size_hint=2**14)
    pairs, counts = np.unique(codes * num_groups + group_ids, return_counts=True)
    return unique_trigrams[pairs // num_groups], pairs % num_groups, counts
