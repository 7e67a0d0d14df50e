"""Joins that handle data skew in the customer key."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import get_shuffle_partitions
from riskloom.sources.workspace import settle, json_row_size

# Keys with more than this fraction of the rows are salted across shuffle partitions. Milder skew
# is left to adaptive query execution (AQE).
HOT_KEY_SHARE = 0.01
_SALTS_PER_PARTITION = 4
_MAX_SALTS = 8192

# Broadcast threshold, compared against the summary's measured size.
BROADCAST_BYTES = 32 * 2**20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], salt_cols: Sequence[str] = ()
) -> DataFrame:
    """Left-join a lookup table of any size, with one row per join key, salting skewed keys.

    One pass over the join key detects at most 1 / HOT_KEY_SHARE hot keys, which may include null.
    Their rows are salted and their lookup rows are replicated once per salt. Pass ``salt_cols``
    that are nearly unique per row so that downstream filters can still be pushed down to the scan.
    """
    # Equal keys of different types must produce the same hash on both sides.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in on)
    )
    hot_hashes = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    hot_salts = min(
        _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), _MAX_SALTS
    )
    num_salts = F.when(key_hash.isin(hot_hashes), hot_salts).otherwise(1)
    # The partition ID spreads out duplicate rows, which a row hash alone would not.
    # Unlike a random salt, it is stable across task retries.
    salt = F.pmod(
        F.hash(*salt_cols or [F.spark_partition_id(), *rows.columns]), num_salts
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = rows.withColumn("_salt", salt).join(replicated, [*on, "_salt"], "left")
    return joined.select(*rows.columns, *lookup.drop(*on).columns)


def join_summary(rows: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a per-group summary, using a broadcast join if it is small, else a salted join."""
    summary = settle(summary)
    return _join_by_size(rows, summary, on, is_small=_is_broadcastable(summary))


def merge_feature_tables(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Full-outer-join tables with one row per key. Numeric nulls become 0; strings stay null."""
    merged = reduce(lambda left, right: left.join(right, key, "full"), tables)
    return merged.fillna(0, [name for name in merged.columns if name != key])


def recode(
    rows: DataFrame, codes: DataFrame, source_cols: Mapping[str, str]
) -> DataFrame:
    """Replace string columns with their category codes; unmatched values become null.

    ``codes`` has one row per ``source_column`` and ``category``, with its ``code``. ``source_cols``
    maps each column being recoded to its ``source_column`` in that table.
    """
    codes = settle(codes.select("source_column", "category", "code"))
    columns = rows.columns
    is_small = _is_broadcastable(codes)
    for name, source in source_cols.items():
        lookup = codes.filter(F.col("source_column") == source)
        lookup = lookup.select(
            F.col("category").alias(name), F.col("code").alias(f"_code_of_{name}")
        )
        rows = _join_by_size(rows, lookup, [name], is_small=is_small)
    return rows.select(
        *(
            F.col(f"_code_of_{name}").alias(name) if name in source_cols else name
            for name in columns
        )
    )


def _is_broadcastable(materialized: DataFrame) -> bool:
    # A local DataFrame can be measured on the driver without launching a task.
    sizes = materialized.select(
        json_row_size() if materialized.isLocal() else F.sum(json_row_size())
    )
    return sum(size for [size] in sizes.collect()) <= BROADCAST_BYTES


def _join_by_size(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], *, is_small: bool
) -> DataFrame:
    if is_small:
        return rows.join(F.broadcast(lookup), list(on), "left")
    return join_lookup(rows, lookup, on)
