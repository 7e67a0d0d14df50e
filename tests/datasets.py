"""Edge-case variants of the sample tables. All values added here are synthetic test data."""

from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import add_rows

# Non-nullable columns of each table.
REQUIRED_COLUMNS = {
    "payments": ["transaction_id", "loaded_at"],
    "payment_lines": ["line_id", "file_name", "line_no"],
    "partner_feed": ["txn_id"],
    "customer_labels": ["customer_id"],
    "customer_segments": ["customer_id"],
    "training_profiles": ["customer_id"],
    "score_requests": ["request_id", "received_at"],
    "model_predictions": ["run_id", "case_id", "data_split", "y_pred"],
    "model_runs": ["run_id", "experiment", "model_name", "started_at", "run_status"],
    "model_weights": ["term", "weight"],
    "category_codes": ["source_column", "category", "category_code"],
}
_TABLES_ALLOWING_DUPLICATES = (
    "payments",
    "partner_feed",
    "score_requests",
    "model_predictions",
)
_GROUPING_COLUMNS = ("customer_id", "client_ref", "is_high_risk", "segment", "y_true")

_EDGE_CASE_VALUES = {
    "payments": [
        # In the test session's time zone, this time is in a DST gap and the next in a DST overlap.
        {
            "customer_id": "CU-GAP",
            "transaction_start_time": datetime(2025, 3, 9, 2, 30, 0, 123456),
        },
        {
            "customer_id": "CU-FOLD",
            "transaction_start_time": datetime(2024, 11, 3, 1, 30),
        },
        {"customer_id": None, "transaction_start_time": datetime(2025, 4, 5, 3, 0)},
        {
            "customer_id": "CU-VOID",
            "transaction_start_time": None,
            "amount": float("nan"),
        },
        {"customer_id": "", "amount": -1.0, "product_category": ""},
        {
            "customer_id": " CU-GAP",
            "amount": 0.0,
            "product_category": ' "a",\\\r\nb\r ',
        },
        {
            "customer_id": "CU-WIDE",
            "product_category": "\U0001f4b3",
            "provider_id": "NaN",
        },
        {
            "customer_id": "CU-WIDE",
            "product_category": "\uff21",
            "loaded_at": datetime(2025, 7, 1),
        },
    ],
    "partner_feed": [
        {
            "client_ref": None,
            "txn_date": "2025-04-05 23:30:00-04:30",
            "txn_amt": "1e999",
        },
        {
            "client_ref": "CU-GAP",
            "txn_date": "2025-03-09T02:30:00Z",
            "txn_amt": " +1.5e2 ",
        },
        {"client_ref": "CU-VOID", "txn_date": "2025-02-29", "merchant_category": None},
    ],
    "model_predictions": [
        {"case_id": -1, "y_proba": float("nan")},
        {"case_id": -2, "data_split": "Test", "y_proba": 0.0},
        {"run_id": 1, "case_id": -3, "data_split": "test", "y_true": 1, "y_proba": 1.0},
    ],
}


def derive_dataset(
    source_dir: str,
    target_dir: Path,
    transform: Callable[[str, pa.Table], list[list[dict]]],
) -> str:
    """Apply ``transform`` to each table and write one file per returned batch to ``target_dir``."""
    for name in REQUIRED_COLUMNS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        for rows in transform(name, table):
            add_rows(target_dir, name, pa.Table.from_pylist(rows, table.schema))
    return str(target_dir)


def with_odd_rows(name: str, table: pa.Table) -> list[list[dict]]:
    """Inject nulls into nullable columns, and add duplicate and edge-case rows where allowed."""
    rows = table.to_pylist()
    nullable_columns = [
        column for column in table.column_names if column not in REQUIRED_COLUMNS[name]
    ]
    for offset, column in enumerate(nullable_columns, start=1):
        for row in rows[offset::41]:
            row[column] = None
    edge_cases = [rows[0] | overrides for overrides in _EDGE_CASE_VALUES.get(name, ())]
    return (
        [rows, edge_cases + rows[::17] * 2]
        if name in _TABLES_ALLOWING_DUPLICATES
        else [rows]
    )


def without_values(name: str, table: pa.Table) -> list[list[dict]]:
    """Keep only the required and grouping columns, so that all others are written as null."""
    retained_columns = [
        *REQUIRED_COLUMNS[name],
        *(c for c in _GROUPING_COLUMNS if c in table.column_names),
    ]
    return [
        [
            {column: row[column] for column in retained_columns}
            for row in table.to_pylist()
        ]
    ]
