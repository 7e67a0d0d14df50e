"""Detect and mask credentials with built-in expressions, using regex rules and a randomness model.

Null is treated as empty text. Each row is scanned in full and independently, without a shuffle, so
duplicate rows get identical results and an empty input produces an empty output.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import bind, elements, prefix_scan
from riskloom.llm.secret_model import ALPHABET_PATTERN, RandomnessModel

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"
PLACEHOLDER = "[SECRET]"

# Patterns for a value assigned to a sensitive key, a cloud access key ID, and a long hex string.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_RUN = "[0-9a-f]{24,}"
_MIN_VALUE_LENGTH = 6


def find_secrets(
    df: DataFrame,
    model: RandomnessModel,
    text_col: str = "text",
    min_length: int = 16,
    min_log_ratio: float = 10.0,
    min_ratio_per_char: float = 0.3,
) -> DataFrame:
    """Add ``secrets``, an array of spans sorted by start offset and then by kind.

    Each span has ``kind``, ``start``, ``end`` and ``value_start``, the offset of the secret itself
    after a prefix such as ``password=``. Offsets are zero-based code points; ``end`` is exclusive.

    Each rule yields leftmost, non-overlapping matches; spans of different kinds may overlap.
    The model adds tokens of at least ``min_length`` characters whose log-likelihood ratio meets
    both thresholds, unless a rule span already contains the whole token.
    """
    content = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def extract_assigned_value(match: Column) -> Column:
        value = F.regexp_extract(match, _ASSIGNMENT, 2)
        return F.when(F.length(value) >= _MIN_VALUE_LENGTH, value)

    def keep_if_random(match: Column) -> Column:
        threshold = F.greatest(
            F.lit(min_log_ratio), min_ratio_per_char * F.length(match)
        )
        return F.when(model.log_ratio(match) >= threshold, match)

    spans = F.concat(
        _find_spans(content, "assign", _ASSIGNMENT, extract_assigned_value),
        _find_spans(content, "access", _ACCESS_KEY),
        _find_spans(content, "hex", _HEX_RUN),
        _find_spans(
            content,
            MODEL_KIND,
            f"{ALPHABET_PATTERN}{{{min_length},}}={{0,2}}",
            keep_if_random,
        ),
    )
    return df.withColumn("secrets", bind(F.sort_array(spans), _deduplicate_spans))


def mask_secrets(scanned_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace values detected by ``find_secrets`` with a placeholder, merging overlapping spans.

    Text with no detected secrets, including null, is left unchanged.
    """
    ranges = F.sort_array(
        F.transform(
            "secrets",
            lambda s: F.struct(s["value_start"].alias("start"), s["end"].alias("end")),
        )
    )
    parts = F.struct(
        F.split(text_col, "").alias("characters"),
        ranges["start"].alias("starts"),
        prefix_scan(ranges["end"], F.greatest).alias("covered"),
    )

    def apply_masks(parts: Column) -> Column:
        characters = parts["characters"]
        max_ends = parts["covered"]

        def mask_segment(start: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            segment = F.array_append(elements(characters, prev_end, start), PLACEHOLDER)
            return F.when(start >= prev_end, F.array_join(segment, ""))

        suffix = elements(characters, F.element_at(max_ends, -1), F.size(characters))
        return F.concat_ws("", F.transform(parts["starts"], mask_segment), suffix)

    masked = F.when(F.size("secrets") > 0, bind(parts, apply_masks)).otherwise(
        F.col(text_col)
    )
    return scanned_df.withColumn(text_col, masked)


def _find_spans(
    text: Column,
    kind: str,
    pattern: str,
    extract_value: Callable[[Column], Column] = lambda m: m,
) -> Column:
    """Return match spans. ``extract_value`` returns a match's secret suffix, or null to drop it."""

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            F.lit((*RULE_KINDS, MODEL_KIND).index(kind)).alias("precedence"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            (end - F.length(extract_value(match))).alias("value_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, prefix_scan(lengths, operator.add), build_span)
        valid_spans = F.filter(spans, lambda span: span["value_start"].isNotNull())
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _deduplicate_spans(spans: Column) -> Column:
    rule_ends = F.transform(
        spans, lambda s: F.when(s["kind"] != MODEL_KIND, s["end"]).otherwise(0)
    )

    def drop_covered_model_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda s, i: (s["kind"] != MODEL_KIND) | (s["end"] > max_ends[i])
        )

    deduplicated = bind(prefix_scan(rule_ends, F.greatest), drop_covered_model_spans)
    return F.transform(deduplicated, lambda span: span.dropFields("precedence"))
