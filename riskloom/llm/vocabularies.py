"""Locate and read tokenizer files."""

import os

from pyspark.sql import SparkSession


def default_path(file_name: str) -> str:
    """Return the path to ``file_name`` in the local directory set by ``TOKENIZER_DIR``."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Give the path of {file_name}, or name its folder in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, file_name)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a file from a local path or a Spark-readable URI. Executors need no local copy."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()
