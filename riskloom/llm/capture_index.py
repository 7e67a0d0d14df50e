"""Web archive index ordered by URL key and capture time, built with an external merge sort.

Each archive produces one locally sorted run of captures, which is materialized. Keys sampled from
the runs define range shards of similar size, and each shard merges its slices of all runs with a
loser tree. Shard bounds are full sort keys, so even one URL's history can span many shards.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.sampling import uniform
from riskloom.llm.warc import CAPTURE_SCHEMA, repartition_by_file, scan_archive
from riskloom.session import get_shuffle_partitions
from riskloom.sources.workspace import materialize

_ENTRY_TYPE = pa.struct(
    [*CAPTURE_SCHEMA, ("url_key", pa.string()), ("sort_key", pa.string())]
)
_RUN_SCHEMA = pa.schema({"entries": pa.list_(_ENTRY_TYPE)})
_SLICE_SCHEMA = pa.schema({"shard": pa.int32(), "entries": pa.list_(_ENTRY_TYPE)})
_INDEX_SCHEMA = pa.schema(
    [
        *CAPTURE_SCHEMA,
        ("url_key", pa.string()),
        ("shard", pa.int32()),
        ("line", pa.int64()),
    ]
)

_SAMPLES_PER_SHARD = 100
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
_URL = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(?P<host>\[[^\]]*\]|[^/?#:]*)(?P<port>:\d*)?"
    r"(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style sort key, such as ``org,example)/page?a=1&b=2``.

    Lowercases the URL, sorts its query parameters and drops the scheme, user info, ``www.``,
    default port, trailing slash and fragment. Non-URL input only has case and spaces normalized.
    """
    url = url.strip().lower().replace(" ", "%20")
    if not (parts := _URL.match(url)):
        return url
    host = ",".join(reversed(parts["host"].strip(".").removeprefix("www.").split(".")))
    port = (
        ""
        if parts["port"] in (None, _DEFAULT_PORTS.get(parts["scheme"]))
        else parts["port"]
    )
    query = "&".join(sorted(filter(None, parts["query"].split("&"))))
    return (
        f"{host}{port}){parts['path'].rstrip('/') or '/'}{'?' if query else ''}{query}"
    )


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """K-way merge sorted runs with a loser tree, breaking ties in favour of the earlier run.

    Each internal node stores the loser of its comparison, so replacing the winner takes one
    comparison per level.
    """
    iterators = [iter(run) for run in runs]

    def next_candidate(run_index: int) -> tuple:
        for item in iterators[run_index]:
            return False, item, run_index
        return True, None, run_index

    if not iterators:
        return
    losers = [None] * len(iterators)
    winners = losers + [
        next_candidate(run_index) for run_index in range(len(iterators))
    ]
    for node in range(len(iterators) - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run_index = winners[1]
    while not is_exhausted:
        yield item
        candidate = next_candidate(run_index)
        node = len(iterators) + run_index
        while node := node // 2:
            if losers[node] < candidate:
                candidate, losers[node] = losers[node], candidate
        is_exhausted, item, run_index = candidate


def build_index(manifest: DataFrame, captures_per_shard: int = 200_000) -> DataFrame:
    """Read the manifest's archives and return one row per capture, with its ``url_key``.

    ``shard`` and ``line`` give the global sort order: URL key, capture time, page id (nulls first),
    file name and offset. Duplicate records are kept. An empty manifest produces an empty index.
    """
    runs_df = materialize(
        repartition_by_file(manifest).mapInArrow(
            _sort_runs, from_arrow_schema(_RUN_SCHEMA)
        )
    )
    num_captures = manifest.agg(F.sum("records")).first()[0] or 1
    num_shards = max(
        math.ceil(num_captures / captures_per_shard),
        get_shuffle_partitions(manifest.sparkSession),
    )
    bounds = _compute_shard_bounds(
        runs_df, num_shards, _SAMPLES_PER_SHARD * num_shards / num_captures
    )

    def slice_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run.values for batch in batches for run in batch["entries"]):
            shard_ids = (
                bisect_right(bounds, key) for key in run.field("sort_key").to_pylist()
            )
            sizes = {shard: len(list(group)) for shard, group in groupby(shard_ids)}
            slices = pa.ListArray.from_arrays(np.cumsum([0, *sizes.values()]), run)
            yield pa.record_batch([list(sizes), slices], _SLICE_SCHEMA)

    slices_df = runs_df.mapInArrow(slice_runs, from_arrow_schema(_SLICE_SCHEMA))
    return slices_df.groupBy("shard").applyInArrow(
        _merge_shard, from_arrow_schema(_INDEX_SCHEMA)
    )


def capture_history(index_df: DataFrame, url: str) -> DataFrame:
    """Return all captures with the same canonical key as ``url``, oldest first."""
    return index_df.where(F.col("url_key") == url_key(url)).orderBy("shard", "line")


def _sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        run = sorted(map(_entry, scan_archive(file)), key=itemgetter("sort_key"))
        yield pa.record_batch([[run]], _RUN_SCHEMA)


def _entry(record: dict) -> dict:
    key = url_key(record["url"])
    page = "" if record["page_id"] is None else f"{record['page_id'] + 2**63:016x}"
    location = f"{record['file'].rpartition('/')[2]} {record['offset']:012x}"
    entry = {name: record[name] for name in CAPTURE_SCHEMA.names}
    return entry | {
        "url_key": key,
        "sort_key": f"{key} {record['captured_at']} {page} {location}",
    }


def _compute_shard_bounds(
    runs_df: DataFrame, num_shards: int, sample_rate: float
) -> list[str]:
    """Return the lower bound of every shard but the first, collecting only one key per shard."""
    keys_df = runs_df.select(F.explode("entries.sort_key").alias("key"))
    sample_df = keys_df.where(uniform(0, "key") < sample_rate).repartitionByRange(
        num_shards, "key"
    )
    min_keys_df = sample_df.groupBy(F.spark_partition_id()).agg(
        F.min("key").alias("key")
    )
    return sorted(row.key for row in min_keys_df.collect())[1:]


def _merge_shard(slices: pa.Table) -> pa.Table:
    runs = slices["entries"].combine_chunks()
    keys = runs.values.field("sort_key").to_pylist()
    cursors = [
        zip(keys[a:b], range(a, b)) for a, b in pairwise(runs.offsets.to_pylist())
    ]
    order = [index for _, index in merge_runs(cursors)]
    merged = pa.Table.from_struct_array(runs.values.take(order)).drop_columns(
        "sort_key"
    )
    shard = pa.repeat(slices["shard"][0], len(order))
    return merged.append_column("shard", shard).append_column(
        "line", pa.array(range(len(order)))
    )
