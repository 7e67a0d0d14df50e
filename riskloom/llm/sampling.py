"""Hash-based sampling that is deterministic across task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and key columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / 2.0**53


def bounded_sample(df: DataFrame, key_col: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows with the lowest key hashes.

    The input is prefiltered to about twice that many rows so that the cost of the final top-k
    selection does not grow with the number of tasks.
    """
    random_value = uniform(seed, key_col)
    candidates = df.filter(random_value < 2 * max_rows / max(df.count(), 1))
    return candidates.distinct().orderBy(random_value).limit(max_rows)
