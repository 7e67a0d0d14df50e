"""DuckDB reference queries for the ingestion jobs."""

from riskloom.plans.customers_sql import build_profiles_query
from riskloom.plans.inputs_sql import (
    PAYMENTS,
    TEXT_COLUMNS,
    expand_template,
    build_rfm_query,
)
from riskloom.schema import PAYMENT_RECORD


def _parse_double(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
        AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"""


def _parse_integer(column: str, sql_type: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?\d+ *')
        THEN try_cast({column} AS {sql_type}) END"""


def _parse_timestamp(column: str, time_pattern: str) -> str:
    trimmed = f"trim({column}, ' ')"
    offset_minutes = f"""coalesce(
        60 * try_cast({trimmed}[21:22] AS INT) + try_cast({trimmed}[24:] AS INT), 0)"""
    return rf"""CASE WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d{time_pattern}')
        AND {trimmed} >= '0001' AND {trimmed}[12:13] < '24' AND {offset_minutes} <= 18 * 60
        THEN try_cast({trimmed}[:19] AS TIMESTAMP)
            - to_minutes(if({trimmed}[20] = '-', -1, 1) * {offset_minutes}) END"""


_TIME_PATTERN = r"[T ]\d\d:[0-5]\d:[0-5]\d"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"][^,]*|)'
_NAMED_FIELDS = ", ".join(
    f"if(accepted, nullif(fields[{position}], ''), NULL) AS {name}"
    for position, name in enumerate(PAYMENT_RECORD.names, start=1)
)

INGESTED_LINES = f"""
WITH split AS (
    SELECT line_id,
        coalesce(regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{15}}'), FALSE) AS accepted,
        list_transform(regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM payment_lines WHERE line_text IS DISTINCT FROM '{",".join(PAYMENT_RECORD.names)}')
SELECT * REPLACE (
    {_parse_integer("country_code", "BIGINT")} AS country_code,
    {_parse_double("amount")} AS amount,
    {_parse_double("gross_value")} AS gross_value,
    {_parse_timestamp("transaction_start_time", _TIME_PATTERN + "Z?")} AS transaction_start_time,
    {_parse_integer("pricing_strategy", "BIGINT")} AS pricing_strategy,
    {_parse_integer("fraud_result", "INT")} AS fraud_result)
FROM (SELECT line_id, accepted, {_NAMED_FIELDS} FROM split)"""

CSV_ROUND_TRIP_PAYMENTS = f"""
SELECT * REPLACE ({expand_template("nullif(@, '') AS @", TEXT_COLUMNS)}) FROM {PAYMENTS}"""

_LOAD_ORDER = "loaded_at, transaction_id, customer_id, transaction_start_time"
FIRST_LOADED_PAYMENTS = f"""
SELECT (row_number() OVER (ORDER BY {_LOAD_ORDER}))::INT AS load_rank, {_LOAD_ORDER}
FROM payments QUALIFY load_rank <= 10000"""

_PARTNER_TIME = _parse_timestamp(
    "txn_date", rf"({_TIME_PATTERN}(Z|[+-]\d\d:[0-5]\d)?)?"
)

PARSED_PARTNER_FEED = f"""
SELECT txn_id, client_ref, {_PARTNER_TIME} AS txn_time, {_parse_double("txn_amt")} AS amount,
    txn_date IS NOT NULL AND txn_time IS NULL AS bad_time,
    txn_amt IS NOT NULL AND amount IS NULL AS bad_amount
FROM partner_feed"""

_PARTNER_PAYMENTS = f"""(
    SELECT client_ref AS customer_id, {_PARTNER_TIME} AS transaction_start_time,
        {_parse_double("txn_amt")} AS amount, txn_kind, merchant_category
    FROM partner_feed)"""

PARTNER_RFM = f"SELECT * FROM {build_rfm_query(_PARTNER_PAYMENTS, 1)}"
PARTNER_PROFILES = build_profiles_query(
    _PARTNER_PAYMENTS, ["txn_kind", "merchant_category"]
)
