"""Shared test helpers for comparing tables, running SQL and writing small input datasets."""

import io
import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return pa.table(connection.sql(query))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows of a Spark DataFrame or Arrow table as tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats with a 1e-9 tolerance."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(
    result: DataFrame | pa.Table, query: str, data_dir: str | Path
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the query output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir)
    schemas = [
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def add_rows(
    data_dir: Path,
    table_name: str,
    rows: pa.Table | Sequence[dict],
    schema: StructType | None = None,
):
    """Append one Parquet file to a table in ``data_dir``. Columns omitted from a row are null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def read_json(directory: Path) -> list[dict]:
    """Read all records from the JSON Lines files under ``directory``."""
    lines = (
        line
        for file in sorted(directory.rglob("*.json"))
        for line in file.read_text().split("\n")
    )
    return [json.loads(line) for line in lines if line]


def read_csv(directory: Path) -> pd.DataFrame:
    """Read a directory of CSV files with pandas, as an external consumer would."""
    return pd.concat(
        map(pd.read_csv, sorted(directory.glob("*.csv"))), ignore_index=True
    )


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def penalised_loss(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    row_weights=1.0,
    c=1.0,
    penalty="l2",
) -> float:
    """Compute the regularized logistic loss. ``weights[0]`` is the intercept."""
    margins = weights[0] + features @ weights[1:]
    penalty_term = (
        np.abs(weights[1:]).sum() if penalty == "l1" else (weights[1:] ** 2).sum() / 2
    )
    return float(
        c * (row_weights * (np.logaddexp(0, margins) - labels * margins)).sum()
        + penalty_term
    )


def fit_ridge_logistic(
    features: np.ndarray, labels: np.ndarray, row_weights=1.0, c=1.0
) -> np.ndarray:
    """Fit L2-regularized logistic regression locally using damped Newton steps."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    penalty_matrix = np.diag([0.0] + [1 / c] * features.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(200):
        p = logistic_probability(features, weights)
        gradient = (
            design_matrix.T @ (row_weights * (p - labels)) + penalty_matrix @ weights
        )
        hessian = (
            design_matrix.T * (row_weights * p * (1 - p))
        ) @ design_matrix + penalty_matrix
        weights -= 0.25 * np.linalg.solve(hessian, gradient)
    return weights


def logistic_probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the predicted probability of class 1. ``weights[0]`` is the intercept."""
    return np.exp(-np.logaddexp(0, -(weights[0] + features @ weights[1:])))


def standardized(*columns) -> np.ndarray:
    """Stack the columns into a matrix of z-scores, using 0 where undefined."""
    values = np.column_stack(columns).astype(float)
    return np.nan_to_num(
        (values - np.nanmean(values, axis=0)) / np.nanstd(values, axis=0)
    )


def standardize_log_rfm(customers: pd.DataFrame) -> np.ndarray:
    """Return each customer's standardized recency, log frequency and log monetary value."""
    monetary = customers["monetary"].where(customers["monetary"] > -1)
    return standardized(
        customers["recency"], np.log1p(customers["frequency"]), np.log1p(monetary)
    )


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    return ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroid of each cluster, ordered by cluster label."""
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
