"""Document quality scoring using weighted k-nearest neighbours in a latent semantic space.

Each text is represented by TF-IDF weights over three feature groups: words, character shape
trigrams, and the distance to each word bigram's previous occurrence. A truncated SVD fitted on the
labelled examples reduces these to a low-dimensional embedding.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.blocks import (
    annotate,
    hash_words,
    splitmix64,
    split_words,
    sum_over_batches,
    text_blocks,
    normalize_rows,
    sanitize_text,
)
from riskloom.llm.sampling import bounded_sample
from riskloom.sources.workspace import materialize

# Character classes for shape features. Class 0 is the default, including lowercase and non-ASCII.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
    "!?:;'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)

_WORD_TERMS = 1024
_SHAPE_TERMS = (len(_CHARACTER_CLASSES) + 1) ** 3
_REPEAT_TERMS = 16
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS

_POWER_ITERATIONS = 3
_EXAMPLE_PARTITIONS = 8
_MATMUL_BATCH_ROWS = 64
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """IDF weights, the latent ``basis``, and unit-norm embeddings of the labelled examples."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    dimensions: int = 64,
    seed: int = 42,
) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, a 0/1 label).

    Document frequencies are computed over all documents. The basis and k-NN examples come from a
    hash-based sample of at most ``max_examples`` labelled documents, which bounds the data collected
    and broadcast. Null ids and labels are ignored. Each id counts once, with its labels averaged.
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    idf = _compute_idf(texts.select("text"))
    mean_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = bounded_sample(
        materialize(mean_labels), "doc_id", max_examples, seed
    )
    examples = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .repartition(_EXAMPLE_PARTITIONS)
    )
    basis = _latent_basis(examples, idf, dimensions, seed)

    def embed(block: pa.RecordBatch) -> tuple:
        return (list(normalize_rows(_compute_tf_idf(block["text"], idf) @ basis)),)

    embedded = annotate(
        examples, "vector array<double>", lambda: embed, text=F.col("text")
    )
    table = embedded.drop("text").toArrow().sort_by("doc_id")
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, dimensions)
    return QualityModel(idf, basis, vectors, table["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    neighbours: int = 15,
    weight_exponent: float = 8.0,
) -> DataFrame:
    """Add ``score``, the similarity-weighted mean label of the nearest examples.

    Weights are cosine similarities raised to ``weight_exponent``. Baseline similarity is high, so
    raw cosines would let many distant examples outweigh the few close matches for a rare type of
    low-quality text.

    Each full text is compared with every example. Ties with the k-th neighbour are included, and
    examples with non-positive similarity are excluded. A text with no neighbours scores 0, as null
    and empty texts always do. Identical texts get identical scores.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, model.basis, model.examples, model.labels)
    )

    def score_block(block: pa.RecordBatch) -> tuple:
        idf, basis, examples, labels = broadcast_model.value
        vectors = normalize_rows(_compute_tf_idf(block["text"], idf) @ basis)
        chunks = np.split(
            vectors, range(_MATMUL_BATCH_ROWS, len(vectors), _MATMUL_BATCH_ROWS)
        )
        scores = [
            weighted_vote(chunk @ examples.T, labels, neighbours, weight_exponent)
            for chunk in chunks
        ]
        return (np.concatenate(scores).round(9),)

    return annotate(
        docs, "score double", lambda: score_block, text=sanitize_text(text_col)
    )


def weighted_vote(
    similarities: np.ndarray,
    labels: np.ndarray,
    neighbours: int,
    weight_exponent: float = 1.0,
) -> np.ndarray:
    """Return the weighted mean label of the top-k entries in each row of cosine similarities."""
    if not len(labels):
        return np.zeros(len(similarities))
    kth_index = max(len(labels) - neighbours, 0)
    cutoffs = np.maximum(
        np.partition(similarities, kth_index, axis=1)[:, kth_index, None]
        - _TIE_TOLERANCE,
        _TIE_TOLERANCE,
    )
    rows, neighbour_indices = np.divmod(
        np.flatnonzero(similarities >= cutoffs), len(labels)
    )
    weights = similarities[rows, neighbour_indices] ** weight_exponent
    weighted_sums = np.bincount(
        rows, weights * labels[neighbour_indices], len(similarities)
    )
    total_weights = np.bincount(rows, weights, len(similarities))
    return np.divide(
        weighted_sums,
        total_weights,
        out=np.zeros(len(similarities)),
        where=total_weights > 0,
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        counts = (
            np.hstack(_term_counts(block["text"])) for block in text_blocks([batch])
        )
        return np.append(
            sum((block_counts > 0).sum(axis=0) for block_counts in counts), len(batch)
        )

    totals = sum_over_batches(texts, count_doc_frequencies, _TERMS + 1)
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _latent_basis(
    examples: DataFrame, idf: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Compute an orthonormal basis of the leading right singular vectors by subspace iteration."""
    basis = np.random.default_rng(seed).standard_normal((_TERMS, dimensions))

    def apply_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        tf_idf_blocks = (
            _compute_tf_idf(block["text"], idf) for block in text_blocks([batch])
        )
        return sum(weights.T @ (weights @ basis) for weights in tf_idf_blocks)

    for _ in range(_POWER_ITERATIONS):
        product = sum_over_batches(examples, apply_gram_matrix, _TERMS, dimensions)
        singular_vectors, singular_values, _ = np.linalg.svd(
            product, full_matrices=False
        )
        # Small samples can be rank-deficient; zero out components that are only rounding noise.
        basis = singular_vectors * (singular_values > 1e-9 * singular_values[0])
    return basis


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF vectors, normalising each feature group so the groups have equal weight."""
    feature_groups = zip(
        _term_counts(texts), np.split(idf, [_WORD_TERMS, _WORD_TERMS + _SHAPE_TERMS])
    )
    return np.hstack(
        [
            normalize_rows(np.sqrt(counts) * weights)
            for counts, weights in feature_groups
        ]
    )


def _term_counts(texts: pa.Array) -> list[np.ndarray]:
    """Count hashed words, shape trigrams and repeat distances for each text."""

    def count_terms(
        terms: np.ndarray, text_indices: np.ndarray, num_bins: int
    ) -> np.ndarray:
        flat_indices = text_indices * num_bins + terms.astype(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * num_bins).reshape(
            -1, num_bins
        )

    words, text_indices = split_words(texts)
    hashes = hash_words(words)
    return [
        count_terms(hashes % _WORD_TERMS, text_indices, _WORD_TERMS),
        count_terms(*_shape_trigrams(texts), _SHAPE_TERMS),
        count_terms(
            _repeat_distances(hashes, text_indices), text_indices, _REPEAT_TERMS
        ),
    ]


def _shape_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character-class trigram starting at each byte of a text, and that text's index."""
    byte_to_class = np.zeros(256, np.int16)
    for class_id, chars in enumerate(_CHARACTER_CLASSES, start=1):
        byte_to_class[list(chars.encode())] = class_id
    encoded = texts.cast(pa.binary()).to_pylist()
    classes = byte_to_class[np.frombuffer(b"".join(encoded), np.uint8)]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), list(map(len, encoded))
    )
    shapes = classes.copy()
    for offset in (1, 2):
        shapes *= len(_CHARACTER_CLASSES) + 1
        shapes[:-offset] += classes[offset:] * (
            text_indices[offset:] == text_indices[:-offset]
        )
    return shapes, text_indices


def _repeat_distances(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the log-bucketed repeat distance of the bigram ending at each word.

    This is the bit length of the distance to its previous occurrence in the text, or 0 if none.
    """
    prev_hashes = np.where(
        np.diff(text_indices, prepend=-1) == 0, np.roll(hashes, 1), 0
    )
    bigrams = splitmix64(prev_hashes + text_indices.astype(np.uint64)) ^ hashes
    order = np.argsort(bigrams, kind="stable")
    repeats = np.flatnonzero(np.diff(bigrams[order]) == 0)
    distances = np.zeros(len(hashes), np.int64)
    distances[order[repeats + 1]] = np.frexp(order[repeats + 1] - order[repeats])[1]
    return np.minimum(distances, _REPEAT_TERMS - 1)
