"""A keyed Parquet table with exactly-once upserts, tracked by batch ID."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources import paths
from riskloom.sources.tables import write_table
from riskloom.sources.workspace import create_local_dataframe

BATCH_COLUMN = "_batch"

_SNAPSHOT_DIRS = ("snapshot-a", "snapshot-b")


@dataclass(frozen=True)
class SnapshotTable:
    """A merge-on-read table: ``combine`` merges a snapshot and its deltas into one row per key.

    Each batch writes only its own rows, as a delta. After ``max_deltas`` deltas, the next batch is
    compacted with the existing data into a new snapshot. Directories are reused in rotation and
    marked with their batch ID only once fully written, so the last committed batch stays readable
    after any interruption. Batch IDs must increase, and concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    max_deltas: int = 32

    def last_batch(self) -> int | None:
        """Return the last committed batch ID, or None if there is none."""
        return max(self._parts().values(), default=None)

    def read(self) -> DataFrame:
        """Read as of the last committed batch. The result stays readable during the next batch."""
        reader = self.spark.read.schema(self.schema)
        batch_dfs = {
            batch_id: reader.parquet(f"{self.path}/{name}")
            for name, batch_id in self._parts().items()
        }
        return (
            self._combined(batch_dfs)
            if batch_dfs
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert rows with unique keys, unless this batch or a later one is already committed."""
        active_dirs = self._parts()
        if any(batch_id <= committed_id for committed_id in active_dirs.values()):
            return
        delta_count = len(active_dirs.keys() - _SNAPSHOT_DIRS)
        dir_name = f"delta-{delta_count}"
        if delta_count >= self.max_deltas:
            dir_name = next(name for name in _SNAPSHOT_DIRS if name not in active_dirs)
            rows = self._combined({batch_id - 1: self.read(), batch_id: rows})
        write_table(rows, f"{self.path}/{dir_name}")
        paths.touch(
            self.spark, f"{self.path}/{dir_name}/{BATCH_COLUMN}.{dir_name}.{batch_id}"
        )

    def _combined(self, batch_dfs: dict[int, DataFrame]) -> DataFrame:
        tagged_dfs = [
            df.withColumn(BATCH_COLUMN, F.lit(batch_id))
            for batch_id, df in batch_dfs.items()
        ]
        df = reduce(DataFrame.unionByName, tagged_dfs)
        return (self.combine(df) if len(batch_dfs) > 1 else df).select(
            self.schema.names
        )

    def _parts(self) -> dict[str, int]:
        """Map each active snapshot or delta directory to its batch ID."""
        markers = paths.list_names(self.spark, self.path, f"*/{BATCH_COLUMN}.*")
        batch_ids = {
            name: int(batch_id)
            for _, name, batch_id in (marker.split(".") for marker in markers)
        }
        snapshot_batch_id = max(batch_ids.get(name, -1) for name in _SNAPSHOT_DIRS)
        return {
            name: batch_id
            for name, batch_id in batch_ids.items()
            if batch_id >= snapshot_batch_id
        }


def newest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row from the latest batch."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(BATCH_COLUMN))
    )
    return rows.withColumn(BATCH_COLUMN, row_number).filter(F.col(BATCH_COLUMN) == 1)
