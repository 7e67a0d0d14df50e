"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

BPE keeps a priority queue of adjacent symbol pairs that form a piece and merges the best-scoring
pair, taking the leftmost on a tie. A merge is skipped if a hash of the seed, document key, position
and pair falls below the dropout rate. The same word can therefore be segmented in different ways,
while task retries stay deterministic. A rate of 0 gives the model's standard encoding.

Text is first split between characters that are not adjacent in any piece. The resulting spans have
independent queues, so a block's short spans are vectorised, one candidate per span per step.
"""

import heapq
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.blocks import annotate, code_points, splitmix64, sanitize_text

_SPACE_MARK = "▁"
_NO_PIECE = -1
_ID_BITS = 24

# Length buckets for batching spans. Longer spans are merged individually using a heap.
_WIDTHS = (1, 4, 8, 16, 64)
_SPAN_BATCH_SIZE = 16_384
_NO_MERGE = 2**30


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a SentencePiece BPE model. A negative last entry means no piece."""

    of_character: np.ndarray
    of_byte: np.ndarray
    unknown: int
    neighbours: pd.Index
    pairs: pd.Index
    merged: np.ndarray
    priority: np.ndarray
    spellings: pa.Array

    @classmethod
    def parse(cls, file: bytes) -> Self:
        """Parse a ``.model`` file. The model must use byte fallback and no normalisation."""
        model = SentencePieceProcessor(model_proto=file)
        byte_to_id = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        probe = "A  ﬁ\n "
        preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
        if model.unk_id() in byte_to_id or not preserves_text:
            raise ValueError(
                "Lossless encoding needs byte fallback and no normalisation"
            )
        piece_ids = range(model.get_piece_size())
        vocab = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in piece_ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        }
        char_vocab = {ord(piece): i for piece, i in vocab.items() if len(piece) == 1}
        char_to_id = np.full(max(char_vocab) + 2, model.unk_id(), np.int32)
        char_to_id[list(char_vocab)] = list(char_vocab.values())
        merges = {
            _pack_pair(vocab[piece[:split]], vocab[piece[split:]]): i
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        char_bigrams = {
            _pack_pair(vocab[a], vocab[b])
            for piece in vocab
            for a, b in pairwise(piece)
        }
        ranks = np.unique(
            [-model.get_score(i) for i in piece_ids], return_inverse=True
        )[1]
        id_to_bytes = {i: piece.encode() for piece, i in vocab.items()}
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(byte_to_id)}
        return cls(
            of_character=char_to_id,
            of_byte=byte_to_id,
            unknown=model.unk_id(),
            neighbours=pd.Index(list(char_bigrams)),
            pairs=pd.Index(list(merges)),
            merged=np.array([*merges.values(), _NO_PIECE]),
            priority=np.append(ranks * _WIDTHS[-1], _NO_MERGE).astype(np.int32),
            spellings=pa.array([id_to_bytes.get(i, b"") for i in piece_ids]),
        )

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's piece ids and skipped merge count, given a 64-bit key per text."""
        codepoints, offsets = code_points(
            [f" {text}" if text else "" for text in texts]
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        positions = (np.arange(len(codepoints)) - offsets[text_indices]).astype(
            np.uint64
        )
        symbols = self.of_character.take(codepoints, mode="clip").astype(np.int64)
        chain = _SymbolChain(
            self, symbols, offsets, splitmix64(keys[text_indices] + positions), dropout
        )
        chain.merge_all()

        is_unknown = symbols == self.unknown
        piece_counts = (symbols != _NO_PIECE).astype(np.int64)
        piece_counts[is_unknown] = (
            np.searchsorted([0x80, 0x800, 0x10000], codepoints[is_unknown], "right") + 1
        )
        fallback_bytes = codepoints[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(symbols.astype(np.int32), piece_counts)
        ids[ids == self.unknown] = self.of_byte[np.frombuffer(fallback_bytes, np.uint8)]
        piece_offsets = np.append(0, np.cumsum(piece_counts))[offsets]
        skip_counts = np.bincount(text_indices, chain.skips, len(texts)).astype(
            np.int64
        )
        return pa.ListArray.from_arrays(piece_offsets, ids), skip_counts

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of piece ids to text."""
        offsets = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0)))
        piece_bytes = pa.ListArray.from_arrays(
            offsets, self.spellings.take(ids.flatten()).fill_null(b"")
        )
        joined = pc.binary_join(piece_bytes, pa.scalar(b"")).to_pylist()
        return [text.removeprefix(b" ").decode(errors="replace") for text in joined]

    def piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or -1 if there is none."""
        return self.merged[self.pairs.get_indexer(_pack_pair(left, right))]


class _SymbolChain:
    """Linked list of a block's symbols. A merged symbol keeps its first character's index."""

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        text_offsets: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ):
        self._model = model
        self._symbols = symbols
        self._salts = salts
        self._cutoff = int(dropout * 2**32)
        self._after = np.arange(1, len(symbols) + 1)
        self._before = np.arange(-1, len(symbols))
        self._opens_span = np.ones(len(symbols) + 1, bool)
        self._opens_span[1:-1] = (
            model.neighbours.get_indexer(_pack_pair(symbols[:-1], symbols[1:])) < 0
        )
        self._opens_span[text_offsets] = True
        self._candidates = model.piece_of(symbols, np.roll(symbols, -1))
        self._candidates[self._opens_span[1:]] = _NO_PIECE
        self.skips = np.zeros(len(symbols), np.int32)

    def merge_all(self) -> None:
        """Apply BPE merges to every span, updating the symbols in place."""
        boundaries = np.flatnonzero(self._opens_span)
        starts = boundaries[:-1]
        ends = boundaries[1:]
        lengths = np.diff(boundaries)
        for prev_width, width in pairwise(_WIDTHS):
            spans = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for batch_start in range(0, len(spans), _SPAN_BATCH_SIZE):
                batch = spans[batch_start : batch_start + _SPAN_BATCH_SIZE]
                self._merge_together(starts[batch], ends[batch], width)
        for span in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_by_heap(int(starts[span]), int(ends[span]))

    def _is_skipped(self, salt, pair):
        return splitmix64(salt ^ pair) >> 32 < self._cutoff

    def _join(self, left, right) -> None:
        self._symbols[left], self._symbols[right] = self._candidates[left], _NO_PIECE
        self._after[left] = successor = self._after[right]
        self._before[successor] = left

    def _merge_together(self, starts: np.ndarray, ends: np.ndarray, width: int) -> None:
        """Apply vectorised merges to a batch of spans.

        Each matrix column is one span's queue, and each entry is a priority plus its row index.
        """
        symbols = self._symbols
        priority = self._model.priority
        rows = np.arange(width, dtype=np.int32)[:, None]
        queues = priority[self._candidates[np.minimum(starts + rows, ends - 1)]] + rows
        while len(spans := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            row = best[spans] % _WIDTHS[-1]
            queues[row, spans] = _NO_MERGE
            left = starts[spans] + row
            right = self._after[left]
            pairs = _pack_pair(symbols[left], symbols[right]).view(np.uint64)
            skipped = self._is_skipped(self._salts[left], pairs)
            self.skips[left[skipped]] += 1
            spans = spans[~skipped]
            left = left[~skipped]
            right = right[~skipped]
            self._join(left, right)
            queues[right - starts[spans], spans] = _NO_MERGE
            for second in (left, self._after[left]):
                within_span = np.flatnonzero(~self._opens_span[second])
                span = spans[within_span]
                second = second[within_span]
                first = self._before[second]
                pieces = self._model.piece_of(symbols[first], symbols[second])
                self._candidates[first] = pieces
                row = first - starts[span]
                queues[row, span] = priority[pieces] + row

    def _merge_by_heap(self, start: int, end: int) -> None:
        model, heap = self._model, []

        def get_pair(left: int) -> int | None:
            if (
                left < start
                or self._symbols[left] == _NO_PIECE
                or self._after[left] >= end
            ):
                return None
            return int(
                _pack_pair(self._symbols[left], self._symbols[self._after[left]])
            )

        def push_candidate(left: int) -> None:
            if (pair := get_pair(left)) is not None and pair in model.pairs:
                self._candidates[left] = piece = model.merged[model.pairs.get_loc(pair)]
                heapq.heappush(heap, (int(model.priority[piece]), left, pair))

        for left in range(start, end):
            push_candidate(left)
        while heap:
            _, left, pair = heapq.heappop(heap)
            if pair != get_pair(left):
                continue
            if self._is_skipped(int(self._salts[left]), pair):
                self.skips[left] += 1
                continue
            self._join(left, self._after[left])
            push_candidate(int(self._before[left]))
            push_candidate(left)


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text: str = "text",
    key: str = "doc_id",
    dropout: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces``, ``n_skipped`` merges and a ``lossless`` round-trip flag.

    Use a different seed for each epoch. Rows with the same key and text get the same pieces, and
    null is a valid key. Null and empty texts have no pieces; others are encoded without truncation.
    U+2581, which SentencePiece would convert to a space, is preserved using byte fallback.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout rate must lie between 0 and 1")

    def encode(block: pa.RecordBatch) -> tuple:
        texts = block["text"].to_pylist()
        ids, skip_counts = model.encode(
            texts, block["key"].to_numpy().view(np.uint64), dropout
        )
        lossless = [
            decoded == original for decoded, original in zip(model.decode(ids), texts)
        ]
        return ids, pc.list_value_length(ids), skip_counts, lossless

    schema = "piece_ids array<int>, n_pieces long, n_skipped long, lossless boolean"
    key_hash = F.xxhash64(F.lit(seed), key)
    return annotate(
        docs, schema, lambda: encode, text=sanitize_text(text), key=key_hash
    )


def decode_pieces(
    rows: DataFrame, model: PieceModel, ids: str = "piece_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each list of piece ids.

    Null lists, null ids and control pieces decode to empty text. Invalid UTF-8 bytes become the
    replacement character, and an out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(model.decode(id_lists), pa.string())

    return rows.withColumn("decoded", decode(ids))


def _pack_pair(left, right):
    return left << _ID_BITS | right
