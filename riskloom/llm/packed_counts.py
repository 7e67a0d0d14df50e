"""Exact corpus-wide counts of 64-bit hashes, shuffled as packed rows.

Hashes are range-partitioned, with roughly as many ranges as text blocks. Each block sends one
request row per range with its distinct hashes and local counts, and receives the global counts in
the same order.

A direct exchange needs blocks times ranges rows, each nearly empty in a large corpus. Fan-out is
therefore capped at ``MAX_FAN_OUT``: above that, intermediate stages merge and forward requests,
narrowing the range at each hop. Rows stay densely packed, and every group holds about one block's
worth of hashes in at most ``MAX_FAN_OUT`` rows, even if a hash occurs in every block.
"""

import math
from dataclasses import dataclass
from itertools import count, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# With 4 MiB blocks, one hop supports 32 GiB of distinct text and two hops support 256 TiB.
MAX_FAN_OUT = 8192

_RESPONSE_SCHEMA = pa.schema(
    {"range": pa.int32(), "asker": pa.int32(), "counts": pa.binary()}
)
REQUEST_SCHEMA = _RESPONSE_SCHEMA.append(pa.field("gaps", pa.binary()))


@dataclass(frozen=True)
class Route:
    """Multi-hop routing scheme for count requests.

    Addresses have ``hops`` digits in base ``fan_out``. Each hop sets one, most significant first.
    """

    fan_out: int
    hops: int

    @classmethod
    def between(cls, num_blocks: int) -> Self:
        """Return the route with the fewest hops that can address every block."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= num_blocks)
        return cls(min(math.ceil(num_blocks ** (1 / hops)), MAX_FAN_OUT), hops)

    def ask(
        self, asker: int, hashes: np.ndarray, counts: np.ndarray, hop: int = 1
    ) -> pa.Table:
        """Build ``REQUEST_SCHEMA`` rows from distinct, ascending hashes and their local counts."""
        place_value = self.fan_out ** (self.hops - hop)
        destinations = (hashes >> 32) * self.fan_out**self.hops >> 32
        digits, starts = np.unique(
            destinations // place_value % self.fan_out, return_index=True
        )
        source_digit = asker // place_value % self.fan_out
        slices = [slice(start, end) for start, end in pairwise([*starts, None])]
        columns = {
            "range": asker + (digits.astype(np.int32) - source_digit) * place_value,
            "asker": [asker] * len(slices),
            "counts": [_pack(counts[part]) for part in slices],
            "gaps": [
                _pack(np.diff(hashes[part], prepend=np.uint64(0))) for part in slices
            ],
        }
        return pa.table(columns, schema=REQUEST_SCHEMA)


def serve_count_requests(
    requests_df: DataFrame, route: Route, hop: int = 1
) -> DataFrame:
    """Return one response per request row. Group responses by ``asker`` for ``decode_totals``."""

    def serve_requests(requests: pa.Table) -> pa.Table:
        _, totals, request_indices = _merge_request_counts(requests)
        return _build_responses(requests, totals, request_indices)

    def forward_requests(requests: pa.Table) -> pa.Table:
        hashes, counts, _ = _merge_request_counts(requests)
        return route.ask(requests["range"][0].as_py(), hashes, counts, hop + 1)

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        _, _, request_indices = _merge_request_counts(requests)
        return _build_responses(requests, decode_totals(responses), request_indices)

    by_range = requests_df.groupBy("range")
    if hop == route.hops:
        return by_range.applyInArrow(
            serve_requests, from_arrow_schema(_RESPONSE_SCHEMA)
        )
    forwarded_df = by_range.applyInArrow(
        forward_requests, from_arrow_schema(REQUEST_SCHEMA)
    )
    cogrouped = by_range.cogroup(
        serve_count_requests(forwarded_df, route, hop + 1).groupBy("asker")
    )
    return cogrouped.applyInArrow(relay_responses, from_arrow_schema(_RESPONSE_SCHEMA))


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode one requester's corpus-wide counts, in the order of its requested hashes."""
    return np.concatenate(
        [_unpack(packed) for packed in responses.sort_by("range")["counts"]]
    )


def _merge_request_counts(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct hashes, their summed counts, and each request's indices into them."""
    hashes = [np.cumsum(_unpack(deltas)) for deltas in requests["gaps"]]
    counts = np.concatenate([_unpack(packed) for packed in requests["counts"]])
    unique_hashes, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    split_points = np.cumsum(list(map(len, hashes)))[:-1]
    return unique_hashes, np.bincount(inverse, counts), np.split(inverse, split_points)


def _build_responses(
    requests: pa.Table, totals: np.ndarray, request_indices: list[np.ndarray]
) -> pa.Table:
    counts = [_pack(totals[indices]) for indices in request_indices]
    return pa.table(
        [requests["range"], requests["asker"], counts], schema=_RESPONSE_SCHEMA
    )


def _pack(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress unsigned integers so that leading zeros take almost no space."""
    byte_planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    byte_planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return (
        np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
    )
