"""Tests that multi-index hashing matches brute-force Hamming search."""

import numpy as np
import pytest

from riskloom.llm.hamming import MultiIndex, nearest_codes, sign_code
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, to_tuples

CODES_SCHEMA = "vec_id long, code binary"


def brute_force_top_k(
    codes: np.ndarray, query: np.ndarray, k: int
) -> list[tuple[int, int]]:
    distances = np.unpackbits(codes ^ query, axis=1).sum(axis=1)
    return [
        (int(row), int(distances[row]))
        for row in np.argsort(distances, kind="stable")[:k]
    ]


@pytest.mark.parametrize(
    ("rows", "length"), [(1, 8), (7, 1), (500, 1), (3000, 8), (400, 33)]
)
def test_index_matches_brute_force(rows, length):
    rng = np.random.default_rng(rows)
    codes = rng.integers(256, size=(rows, length), dtype=np.uint8)
    index = MultiIndex(codes)
    for query in [
        codes[0],
        ~codes[0],
        *rng.integers(256, size=(10, length), dtype=np.uint8),
    ]:
        neighbours, distances, _ = index.nearest(query, 10)
        assert list(zip(neighbours, distances)) == brute_force_top_k(codes, query, 10)


def test_search_stops_early_with_close_neighbours():
    codes = np.random.default_rng(1).integers(256, size=(20_000, 8), dtype=np.uint8)
    codes[1:9] = codes[0] ^ np.eye(8, dtype=np.uint8)
    neighbours, _, num_verified = MultiIndex(codes).nearest(codes[0], 5)
    assert neighbours.tolist() == [0, 1, 2, 3, 4] and num_verified < 100


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    codes = np.random.default_rng(2).integers(256, size=(300, 3), dtype=np.uint8)
    codes[::3] = codes[0]
    rows = [(n, code.tobytes()) for n, code in enumerate(codes)]
    edge_cases = [
        rows[1],
        (None, b"abc"),
        (400, None),
        (500, b""),
        (600, b"\x01"),
        (601, b"\x07"),
    ]
    codes_df = with_conflicting_columns(table(spark, rows + edge_cases, CODES_SCHEMA))
    queries_df = codes_df.filter("vec_id % 50 = 0")
    result_df = nearest_codes(
        codes_df, queries_df, k=4, shard_rows=70, queries_per_block=3
    )
    expected = [
        (query_id, rank, *neighbour)
        for query_id in range(0, 300, 50)
        for rank, neighbour in enumerate(
            brute_force_top_k(codes, codes[query_id], 4), start=1
        )
    ]
    assert_same_rows(
        to_tuples(result_df), [*expected, (600, 1, 600, 0), (600, 2, 601, 2)]
    )


def test_empty_table_returns_no_neighbours(spark):
    assert (
        nearest_codes(
            table(spark, [], CODES_SCHEMA), table(spark, [(1, b"a")], CODES_SCHEMA)
        ).count()
        == 0
    )


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 2.0, -3.0, 0.5], [], None]
    df = table(spark, [(vector,) for vector in vectors], "v array<float>")
    assert to_tuples(df.select(sign_code("v"))) == [
        (bytes([0b10000110, 0x80]),),
        (None,),
        (None,),
    ]
