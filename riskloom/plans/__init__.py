"""Batch jobs and reports.

Each job takes a SparkSession and a data directory of ``<table>.parquet`` datasets, and returns a
DataFrame. Jobs that also write output accept an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. A module's ``_sql`` counterpart provides equivalent DuckDB SQL
queries, which the tests use as a reference implementation.
"""
