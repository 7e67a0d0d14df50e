"""Table I/O for Parquet, CSV and JSON. Every writer overwrites its previous output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.concurrency import run_concurrently
from riskloom.functions.numeric import as_number
from riskloom.schema import CUSTOMER
from riskloom.sources import paths

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# For files we write: an explicit line separator preserves carriage returns inside values, and the
# default timestamp format would truncate microseconds.
_LOSSLESS_CSV_OPTIONS = {
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a Parquet table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN so missing values are always null. Spark would sort NaN above every number."""
    return rows.withColumns(
        {
            name: as_number(name)
            for name, dtype in rows.dtypes
            if dtype in ("double", "float")
        }
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory, converting NaN to null."""
    return nan_to_null(spark.read.parquet(table_path(data_dir, table_name)))


def read_dataset(spark: SparkSession, path: str, key: str = CUSTOMER) -> DataFrame:
    """Read ``path`` as CSV if it ends in ``.csv``, otherwise as Parquet, converting NaN to null.

    CSV types are inferred, but ``key`` is read as a string so that IDs 007 and 7 stay distinct.
    """
    if not paths.exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")
    if not path.rstrip("/").endswith(".csv"):
        return nan_to_null(spark.read.parquet(path))
    unbalanced_quotes_df = spark.read.text(path).filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    multi_line = not unbalanced_quotes_df.isEmpty()
    inferred_schema = read_csv(spark, path, multi_line=multi_line).schema
    fields = [
        StructField(key, StringType()) if field.name == key else field
        for field in inferred_schema
    ]
    return nan_to_null(read_csv(spark, path, StructType(fields), multi_line=multi_line))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header. If no schema is given, it is inferred in an extra pass.

    ``multi_line`` lets quoted fields span lines, but each file is then read by a single task.
    """
    reader = spark.read.options(
        header=True, multiLine=multi_line, **CSV_DIALECT
    ).options(**options)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_text`` with ``file_name``, ``block`` and a unique ``line_id``.

    Large files are split into blocks across tasks. Within a block, IDs increase in line order.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV files with a header and read them back.

    CSV cannot distinguish empty strings from missing values, so both are read back as null.
    """
    options = {"header": True, "emptyValue": "", **CSV_DIALECT, **_LOSSLESS_CSV_OPTIONS}
    rows.write.mode("overwrite").options(**options).csv(path)
    return read_csv(
        rows.sparkSession, path, rows.schema, multi_line=True, **_LOSSLESS_CSV_OPTIONS
    )


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table and read it back."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write Parquet with dynamic partition overwrite, leaving other partitions unchanged."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def write_json(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write one JSON document per row, with struct, array and map columns as nested values."""
    rows.write.mode("overwrite").partitionBy(*partition_by).json(
        path, ignoreNullFields=False
    )


def write_reports(spark: SparkSession, output_dir: str, **reports: DataFrame) -> None:
    """Write each report as JSON to ``<output_dir>/reports/<name>``."""
    run_concurrently(
        spark,
        *(
            partial(write_json, df, f"{output_dir}/reports/{name}")
            for name, df in reports.items()
        ),
    )


def load_or_build(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table at ``path``, building it first unless a previous write completed."""
    if paths.has_success_marker(spark, path):
        return spark.read.parquet(path)
    stored_df = write_table(build(), path)
    # Some clusters disable Spark's automatic _SUCCESS marker.
    paths.write_success_marker(spark, path)
    return stored_df
