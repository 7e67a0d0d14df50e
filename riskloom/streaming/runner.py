"""Read tables as streams and write them to sinks with exactly-once semantics."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from riskloom.sources import paths
from riskloom.sources.snapshots import SnapshotTable, newest_per_key
from riskloom.sources.tables import load_or_build, nan_to_null, table_path
from riskloom.sources.workspace import create_local_dataframe

# Split a large backlog into micro-batches so that an interruption does not lose all progress.
MAX_FILES_PER_TRIGGER = 10_000


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Stream the table's existing and newly added files, replacing NaN with null."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", MAX_FILES_PER_TRIGGER
    )
    return nan_to_null(reader.parquet(pattern))


def append_to_table(
    stream_df: DataFrame, output_dir: str, name: str, trigger_interval: str | None
) -> DataFrame:
    """Append the stream to the Parquet table ``<output_dir>/<name>`` and return the full table."""
    path = f"{output_dir}/{name}"
    _run_query(
        stream_df.writeStream.format("parquet").option("path", path),
        output_dir,
        name,
        trigger_interval,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def append_by_batch(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    name: str,
    trigger_interval: str | None,
) -> DataFrame:
    """Append each transformed micro-batch to ``<output_dir>/<name>`` and return the full table.

    Each micro-batch is written to its own partition directory, so replays are idempotent.
    """
    spark = stream_df.sparkSession
    path = f"{output_dir}/{name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_or_build(spark, f"{path}/batch={batch_id}", partial(transform, batch_df))

    _run_query(
        stream_df.writeStream.foreachBatch(write_batch),
        output_dir,
        name,
        trigger_interval,
    )
    if not paths.exists(spark, path):
        return transform(create_local_dataframe(spark, [], stream_df.schema))
    return spark.read.parquet(path).drop("batch")


def upsert_to_table(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    name: str,
    trigger_interval: str | None,
) -> DataFrame:
    """Upsert a streaming aggregate into ``<output_dir>/<name>`` by key and return the full table.

    There is no watermark, so late data always updates the aggregate for its key.
    """
    merge = partial(newest_per_key, keys=keys)
    table = SnapshotTable(
        aggregated_df.sparkSession, f"{output_dir}/{name}", aggregated_df.schema, merge
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # The state store must process each batch once and in full, even if already upserted.
        updates_df.persist().count()
        try:
            table.upsert(batch_id, updates_df)
        finally:
            updates_df.unpersist()

    _run_query(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        name,
        trigger_interval,
    )
    return table.read()


def _run_query(
    writer: DataStreamWriter, output_dir: str, name: str, trigger_interval: str | None
) -> None:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_dir = f"{output_dir}/checkpoints/{name}"
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
