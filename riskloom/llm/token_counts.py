"""Exact byte-level BPE token counts, including for texts too long to encode in one call.

A tokenizer needs many times a text's size in memory, so long texts are encoded in overlapping
chunks with offsets. Tokens near a chunk's edges may be wrong. Adjacent chunks are spliced at a
shared token boundary that is provably stable, meaning it also occurs in the full text's encoding:

* BPE never merges across the words produced by the pre-tokenization pattern.
* Regardless of where a scan starts, a word ends after a run of letters or of digits, and between
  punctuation and whitespace, unless that position is inside a special token.
* The pattern has no lookbehind and one character of lookahead. So a chunk containing the characters
  on both sides of such a position yields the same words as the full text before and after it.

An overlap with no stable boundary is doubled, so a single very long word is encoded in one piece.
"""

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riskloom.llm.blocks import Kernel, annotate, sanitize_text

# The regex that byte-level tokenizers use to split text into words.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that a byte-level vocabulary maps to their own code points; the rest map to 256 and up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# tiktoken is several times faster, but fails on very long words. Longer chunks use tokenizers.
_FAST_CHUNK_CHARS = 2**16


@dataclass(frozen=True)
class ByteVocabulary:
    """A ``tokenizers`` definition, with mappings from token bytes and special tokens to IDs."""

    definition: str
    tokens: dict[bytes, int]
    specials: dict[str, int]

    @classmethod
    def parse(cls, data: bytes) -> Self:
        """Parse a tokenizer file, rejecting it if splicing is not guaranteed to be exact."""
        spec = json.loads(data) | {"padding": None, "truncation": None}
        if not _is_lossless_tokenizer(spec):
            raise ValueError(
                "Splicing needs a byte-level BPE tokenizer that keeps text as it is"
            )
        definition = json.dumps(spec)
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        ids = {
            word: i
            for word, i in spec["model"]["vocab"].items()
            if word not in special_tokens
        }
        # These two checks ensure that merging by ID, as tiktoken does, matches the merge list.
        model = Tokenizer.from_str(definition).model
        merge_ids = [
            ids["".join(pair).replace(" ", "")] for pair in spec["model"]["merges"]
        ]
        if merge_ids != sorted(merge_ids) or any(
            len(model.tokenize(word)) != 1 for word in ids
        ):
            raise ValueError(
                "The merges must build every token, in the order of the ids"
            )
        remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
        to_byte = dict(enumerate(remapped_bytes, start=256))
        tokens = {
            word.translate(to_byte).encode("latin-1"): i for word, i in ids.items()
        }
        return cls(definition, tokens, special_tokens)


class TokenSpan(NamedTuple):
    """The tokens a chunk contributes to the full encoding, and how often its overlap was doubled."""

    ids: np.ndarray
    widenings: int


class OverlapEncoder:
    """Encodes text in overlapping chunks, keeping two chunks in memory at a time."""

    def __init__(
        self, vocabulary: ByteVocabulary, chunk_chars: int, overlap_chars: int
    ):
        self._vocabulary = vocabulary
        self._chunk = chunk_chars
        self._overlap = overlap_chars
        self._fast = tiktoken.Encoding(
            "chunks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=vocabulary.tokens,
            special_tokens=vocabulary.specials,
        )

    def stretches(self, text: str) -> Iterator[TokenSpan]:
        """Yield token spans that concatenate to the encoding of the full text."""
        start = 0
        end = self._chunk + self._overlap
        first = 0
        widenings = 0
        current_ids = self._encode(text[:end])
        while end < len(text):
            overlap = self._overlap << widenings
            next_start = end - overlap
            next_end = end + self._chunk
            next_ids = self._encode(text[next_start:next_end])
            left, right = start + self._offsets(
                current_ids
            ), next_start + self._offsets(next_ids)
            shared_offsets = np.intersect1d(
                left[left > next_start], right[right < end]
            ).tolist()
            boundary = next(
                (pos for pos in shared_offsets if self._is_stable(text, pos)), None
            )
            if boundary is None:
                end, widenings = end + overlap, widenings + 1
                current_ids = self._encode(text[start:end])
                continue
            stop, resume = (
                np.searchsorted(side, boundary, "right") - 1 for side in (left, right)
            )
            yield TokenSpan(current_ids[first:stop], widenings)
            current_ids = next_ids
            start = next_start
            end = next_end
            first = resume
            widenings = 0
        yield TokenSpan(current_ids[first:], widenings)

    def _encode(self, chunk: str) -> np.ndarray:
        if len(chunk) <= _FAST_CHUNK_CHARS:
            return self._fast.encode_to_numpy(
                chunk, allowed_special="all", disallowed_special=()
            )
        return np.array(
            self._unlimited.encode(chunk, add_special_tokens=False).ids, np.uint32
        )

    def _offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of characters that start before each token, followed by the total."""
        return np.append(0, np.cumsum(self._characters[ids]))

    def _is_stable(self, text: str, pos: int) -> bool:
        before, after = map(unicodedata.category, text[pos - 1 : pos + 1])
        # A code point unassigned in Python's Unicode database may be a letter to the tokenizer.
        ends_run = before[0] in "LN" and after[0] != before[0] and after != "Cn"
        ends_punctuation = before[0] in "MPS" and text[pos] in " \t\r\n"
        return (ends_run or ends_punctuation) and not any(
            token in text[max(pos - len(token) + 1, 0) : pos + len(token) - 1]
            for token in self._vocabulary.specials
        )

    @cached_property
    def _characters(self) -> np.ndarray:
        """The number of characters that start in each token, indexed by token ID."""
        counts = np.zeros(self._fast.n_vocab, np.int64)
        continuations = bytes(range(0x80, 0xC0))
        tokens = self._vocabulary.tokens
        special_tokens = self._vocabulary.specials
        counts[list(tokens.values())] = [
            len(t.translate(None, continuations)) for t in tokens
        ]
        counts[list(special_tokens.values())] = list(map(len, special_tokens))
        return counts

    @cached_property
    def _unlimited(self) -> Tokenizer:
        return Tokenizer.from_str(self._vocabulary.definition)


def count_tokens(
    df: DataFrame,
    vocabulary: ByteVocabulary,
    text_col: str = "text",
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
    with_ids: bool = False,
) -> DataFrame:
    """Add ``n_tokens``, ``n_chunks``, ``n_widenings`` and, optionally, ``token_ids``.

    Tokens match the ``tokenizers`` output for the full text, with no added tokens, truncation or
    padding. Special token strings in the text are encoded as special tokens. Null and empty texts
    have 0 tokens. Rows are independent, so duplicates get identical counts and there is no shuffle.
    """
    if not 1 <= overlap_chars <= chunk_chars:
        raise ValueError(
            "The overlap must be at least one character and at most a chunk"
        )

    def make_kernel() -> Kernel:
        encoder = OverlapEncoder(vocabulary, chunk_chars, overlap_chars)

        def count_text_tokens(content: str) -> tuple:
            sizes, widenings, id_chunks = [], 0, []
            for span in encoder.stretches(content):
                sizes.append(len(span.ids))
                widenings += span.widenings
                if with_ids:
                    id_chunks.append(span.ids.astype(np.int32))
            counts = sum(sizes), len(sizes), widenings
            return (*counts, np.concatenate(id_chunks)) if with_ids else counts

        def kernel(block: pa.RecordBatch) -> list:
            return list(zip(*map(count_text_tokens, block["text"].to_pylist())))

        return kernel

    schema = "n_tokens long, n_chunks int, n_widenings int"
    if with_ids:
        schema += ", token_ids array<int>"
    return annotate(df, schema, make_kernel, text=sanitize_text(text_col))


def _is_lossless_tokenizer(spec: dict) -> bool:
    splitter = spec["pre_tokenizer"] or {}
    options = ("lstrip", "rstrip", "single_word")
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not (
            splitter["add_prefix_space"]
            or spec["normalizer"]
            or spec["model"].get("dropout")
        )
        and not any(
            token[option] for token in spec["added_tokens"] for option in options
        )
    )
