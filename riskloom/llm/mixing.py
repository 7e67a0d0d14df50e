"""Corpus sampling that jointly matches target token shares by source, language and topic.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), assigns a factor to each value
of each margin and adjusts one margin at a time until the expected token counts meet all targets. A
document's sampling probability is the product of its factors, capped at 1.
"""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.blocks import (
    annotate,
    hash_words,
    split_words,
    temp_column_name,
    sanitize_text,
)
from riskloom.llm.sampling import uniform

MARGINS = ("source", "lang", "topic")

# Maximum size of the contingency table that is raked and broadcast. Exceeding it raises an error.
MAX_CELLS = 500_000

_MAX_SWEEPS = 1000
_TOLERANCE = 1e-9
_MIN_KEYWORD_LENGTH = 6

Targets = Mapping[str, Mapping[object, float]]

log = logging.getLogger(__name__)


def with_tokens_and_topic(
    docs: DataFrame, text_col: str = "text", num_topics: int = 8
) -> DataFrame:
    """Add ``n_tokens``, the whitespace-delimited word count, and a coarse zero-based ``topic``.

    The topic is a placeholder for a classifier's output: a hash bucket of the text's most frequent
    word of six or more characters, with ties broken by highest hash. Texts with no such word get a
    null topic. Null text is treated as an empty string.
    """

    def compute_features(block: pa.RecordBatch) -> tuple:
        words, text_ids = split_words(block["text"])
        word_ids = words.indices.to_numpy()
        is_long = (
            pc.utf8_length(words.dictionary).to_numpy()[word_ids] >= _MIN_KEYWORD_LENGTH
        )
        text_word_keys = (text_ids * len(words.dictionary) + word_ids)[is_long]
        _, first_indices, counts = np.unique(
            text_word_keys, return_index=True, return_counts=True
        )
        scores = counts << 32 | (
            hash_words(words)[is_long][first_indices] >> 32
        ).astype(np.int64)
        max_scores = np.zeros(len(block), np.int64)
        np.maximum.at(max_scores, text_ids[is_long][first_indices], scores)
        return np.bincount(text_ids, minlength=len(block)), pa.array(
            max_scores % num_topics, mask=max_scores == 0
        )

    return annotate(
        docs,
        "n_tokens long, topic int",
        lambda: compute_features,
        text=sanitize_text(text_col),
    )


def mix_documents(
    docs: DataFrame,
    targets: Targets | None = None,
    margins: Sequence[str] = MARGINS,
    token_share: float = 0.5,
    temperature: float = 2.0,
    tokens_col: str = "n_tokens",
    key_col: str = "doc_id",
    seed: int = 42,
) -> DataFrame:
    """Add each document's calibrated sampling ``probability`` and a ``sampled`` flag.

    The sample is expected to contain ``token_share`` of all tokens. ``targets`` gives relative
    weights per margin and value; omitted values get zero weight. An omitted margin targets its
    current shares raised to the power 1 / ``temperature``, which flattens the distribution. A value
    with too few tokens is fully sampled and its shortfall is redistributed to the others.
    Conflicting targets are approximated and a warning is logged.

    A null margin value is its own category, and a null token count is treated as 0. Sampling uses a
    hash of the key, so duplicate rows are kept or dropped together. The input is scanned twice, and
    only aggregated totals are shuffled.
    """
    targets = targets or {}
    if not 0 < token_share <= 1 or not set(targets) <= set(margins):
        raise ValueError(
            "The token share must be in (0, 1], and every target must name a margin"
        )
    cell_col = temp_column_name()
    # xxhash64 skips nulls, so include null indicators to keep cells distinct.
    cell_id = F.xxhash64(*margins, *(F.isnull(margin) for margin in margins))
    totals_df = docs.groupBy(*margins).agg(
        F.sum(F.greatest(tokens_col, F.lit(0))).alias(tokens_col)
    )
    cells = (
        totals_df.withColumn(cell_col, cell_id)
        .limit(MAX_CELLS + 1)
        .toArrow()
        .sort_by(cell_col)
    )
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"The margins have more than {MAX_CELLS} combinations; use coarser ones"
        )

    cell_tokens = cells[tokens_col].to_numpy().astype(float)
    levels = []
    target_totals = []
    for margin in margins:
        values = cells[margin].combine_chunks().dictionary_encode("encode")
        levels.append(values.indices.to_numpy())
        available = np.bincount(levels[-1], cell_tokens)
        weights = available ** (1 / temperature)
        if margin in targets:
            weights = np.array(
                [targets[margin].get(v, 0.0) for v in values.dictionary.to_pylist()]
            )
        target_totals.append(
            allocate_budget(weights, available, token_share * cell_tokens.sum())
        )

    probabilities = rake(cell_tokens, levels, target_totals, token_share)
    probability_table = pa.table(
        {cell_col: cells[cell_col], "probability": probabilities}
    )
    lookup_df = F.broadcast(docs.sparkSession.createDataFrame(probability_table))
    weighted_df = (
        docs.drop("probability")
        .withColumn(cell_col, cell_id)
        .join(lookup_df, cell_col)
        .drop(cell_col)
    )
    return weighted_df.withColumn(
        "sampled", uniform(seed, key_col) < F.col("probability")
    )


def allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to ``weights``, capping each share at ``available``."""
    allocations = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = budget - allocations[~is_active].sum()
        allocations[is_active] = (
            remaining * weights[is_active] / weights[is_active].sum()
        )
        if not (is_capped := allocations > available).any():
            break
        allocations[is_capped] = available[is_capped]
        is_active &= ~is_capped
    return allocations


def rake(
    cell_tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    target_totals: Sequence[np.ndarray],
    initial_weight: float,
) -> np.ndarray:
    """Fit per-cell sampling probabilities so each margin's expected tokens match its targets.

    For each margin, ``levels`` maps every cell to an index into that margin's ``target_totals``.
    """
    weights = np.full(len(cell_tokens), float(initial_weight))
    max_error = 0.0
    for _ in range(_MAX_SWEEPS):
        max_error = 0.0
        for level, target in zip(levels, target_totals):
            expected = np.bincount(
                level, cell_tokens * np.minimum(weights, 1), len(target)
            )
            max_error = max(
                max_error, np.abs(expected - target).sum() / max(target.sum(), 1)
            )
            factors = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            # Cap the weights, which would diverge for a fully sampled cell still below target.
            weights = np.minimum(weights * factors[level], 1 / _TOLERANCE)
        if max_error <= _TOLERANCE:
            break
    if max_error > 1e-3:
        log.warning(
            "The targets conflict: a margin is off by %.1f%% of the tokens",
            100 * max_error,
        )
    return np.minimum(weights, 1)
