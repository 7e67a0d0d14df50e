"""Storage for intermediate results that survives executor loss.

Results are written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources import paths

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maximum row count and per-row JSON size for a summary to be kept in driver memory.
SMALL_TABLE_ROWS = 10_000
SMALL_ROW_BYTES = 3000

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    job_dir = output_dir or f"{get_shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job, job_dir)
    return job_dir


def scratch_dir(spark: SparkSession, name: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the shared directory."""
    return paths.temporary_folder(spark, get_shared_dir(spark), name)


def json_row_size() -> Column:
    """Return each row's size in bytes when serialized as JSON."""
    return F.octet_length(F.to_json(F.struct("*")))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint so that repeated reads do not recompute the DataFrame."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Spark tasks to read."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def settle(summary: DataFrame) -> DataFrame:
    """Materialize a summary as a local relation if it is small, otherwise as a checkpoint.

    Call ``isLocal()`` on the result to check which was used.
    """
    if summary.isLocal():
        return summary
    checkpointed_df = materialize(summary)
    size_checked_df = checkpointed_df.select(
        F.when(json_row_size() <= SMALL_ROW_BYTES, F.struct("*"))
    )
    collected_rows = [row for [row] in size_checked_df.take(SMALL_TABLE_ROWS + 1)]
    if len(collected_rows) > SMALL_TABLE_ROWS or None in collected_rows:
        return checkpointed_df
    return create_local_dataframe(summary.sparkSession, collected_rows, summary.schema)
