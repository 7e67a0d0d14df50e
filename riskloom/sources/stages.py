"""Cached stage outputs for long jobs, reused until their options or dependencies change."""

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import paths
from riskloom.sources.tables import write_table


class StageCache:
    """A cache that marks each completed stage with a hash of its options and upstream builds.

    Rebuilding a stage gives it a new marker, which invalidates all downstream stages.
    """

    def __init__(self, spark: SparkSession, cache_dir: str):
        self._spark, self._folder = spark, cache_dir
        self._marks: dict[str, str] = {}

    def run(
        self,
        name: str,
        write: Callable[[str], object],
        depends_on: Sequence[str] = (),
        **options,
    ) -> str:
        """Return the stage's output path, calling ``write`` first if it is missing or stale."""
        cache_key = json.dumps(
            [options, [self._marks[upstream] for upstream in depends_on]],
            sort_keys=True,
        )
        path = f"{self._folder}/{name}"
        prefix = f"_built-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}-"
        markers = paths.list_names(self._spark, path, f"{prefix}*")
        if not (markers and paths.has_success_marker(self._spark, path)):
            write(path)
            markers = [f"{prefix}{uuid.uuid4().hex}"]
            paths.write_success_marker(self._spark, path)
            paths.touch(self._spark, f"{path}/{markers[0]}")
        self._marks[name] = markers[0]
        return path

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        depends_on: Sequence[str] = (),
        **options,
    ) -> DataFrame:
        """Read a stage cached as a Parquet table, building it first if it is missing or stale."""
        path = self.run(
            name, lambda path: write_table(build(), path), depends_on, **options
        )
        return self._spark.read.parquet(path)
