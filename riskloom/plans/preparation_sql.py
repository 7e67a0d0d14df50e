"""DuckDB reference queries for the preparation jobs."""

from riskloom.plans.customers_sql import build_profiles_query
from riskloom.plans.inputs_sql import (
    NUMERIC_COLUMNS,
    PAYMENTS,
    TEXT_COLUMNS,
    most_frequent_value,
    expand_template,
    nullif_nan,
    union_from_template,
    z_score,
)
from riskloom.schema import AMOUNT_FEATURES

_IMPUTE_TEXT_TEMPLATE = f"""coalesce(@, if((SELECT 10 * (count(*) - count(@)) < count(*) FROM payments),
    {most_frequent_value("@", "payments")}, 'Unknown')) AS @"""

IMPUTED_PAYMENTS = f"""
SELECT * REPLACE (
    {expand_template(_IMPUTE_TEXT_TEMPLATE, TEXT_COLUMNS)},
    {expand_template(f"coalesce(@::DOUBLE, (SELECT median(@::DOUBLE) FROM {PAYMENTS})) AS @", NUMERIC_COLUMNS)},
    coalesce(transaction_start_time, (SELECT max(transaction_start_time) FROM payments),
        TIMESTAMP '2023-01-01') AS transaction_start_time)
FROM {PAYMENTS}"""

PAYMENTS_WITHIN_FENCES = f"""
WITH quartiles AS (
    SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM {PAYMENTS})
SELECT transaction_id, loaded_at, customer_id, amount FROM {PAYMENTS}
WHERE amount BETWEEN (SELECT q1 - 1.5 * (q3 - q1) FROM quartiles)
    AND (SELECT q3 + 1.5 * (q3 - q1) FROM quartiles)"""

_PROFILE_VALUES = union_from_template(
    f"SELECT '@' AS column_name, {nullif_nan('@')} AS x FROM training_profiles",
    AMOUNT_FEATURES,
)
CLIPPED_VALUES = f"""
WITH vals AS {_PROFILE_VALUES}
SELECT column_name, lower_limit, upper_limit, count(*) FILTER (x < lower_limit) AS raised_count,
    count(*) FILTER (x > upper_limit) AS lowered_count
FROM vals JOIN (
    SELECT column_name, round(quantile_cont(x, 0.01), 8) AS lower_limit,
        round(quantile_cont(x, 0.99), 8) AS upper_limit
    FROM vals GROUP BY 1) USING (column_name)
GROUP BY ALL"""

_CLIP_TEMPLATE = """least(greatest(@::DOUBLE, quantile_cont(@::DOUBLE, 0.01) OVER ()),
    quantile_cont(@::DOUBLE, 0.99) OVER ()) AS @"""
_PROFILE_NUMERIC_COLUMNS = (
    *AMOUNT_FEATURES,
    "date_count",
    "days_since_last_transaction",
    "transaction_frequency_days",
)
PREPROCESSED_CUSTOMERS = f"""
SELECT * REPLACE ({expand_template(_CLIP_TEMPLATE, _PROFILE_NUMERIC_COLUMNS)}) FROM ({build_profiles_query(f"({IMPUTED_PAYMENTS})")})"""

_SCALED_COLUMNS = ("amount", "gross_value", "pricing_strategy", "country_code")
_ONE_HOT_COLUMNS = ("provider_id", "product_category", "channel_id")


def _vocabulary(source: str) -> str:
    distinct_categories = union_from_template(
        f"SELECT DISTINCT '@' AS source_column, @ AS category FROM {source} WHERE @ IS NOT NULL",
        _ONE_HOT_COLUMNS,
    )
    return f"""(SELECT *, (3 + row_number() OVER (
        ORDER BY list_position({list(_ONE_HOT_COLUMNS)}, source_column), category))::INT AS slot
    FROM {distinct_categories})"""


def _build_encoding_query(fit_filter: str, transform_filter: str) -> str:
    impute_template = (
        "coalesce(@::DOUBLE, (SELECT median(@::DOUBLE) FROM history)) AS @"
    )
    z_score_template = """coalesce((@ - (SELECT avg(@) FROM learned))
        / (SELECT if(min(@) < max(@), stddev_pop(@), 1) FROM learned), 0) AS @_z"""
    index_template = (
        "(SELECT slot FROM vocabulary WHERE source_column = '@' AND category = @)"
    )
    return f"""
    WITH history AS (SELECT * FROM {PAYMENTS} WHERE {fit_filter}),
    vocabulary AS {_vocabulary("history")},
    filled AS (
        SELECT transaction_id, loaded_at, {expand_template(impute_template, _SCALED_COLUMNS)},
            {expand_template(f"coalesce(@, {most_frequent_value('@', 'history')}) AS @", _ONE_HOT_COLUMNS)}
        FROM {PAYMENTS}),
    learned AS (SELECT * FROM filled WHERE {fit_filter})
    SELECT transaction_id, loaded_at, {expand_template(z_score_template, _SCALED_COLUMNS)},
        {expand_template(index_template, ["provider_id"])} AS provider_slot,
        {expand_template(index_template, ["product_category"])} AS category_slot,
        {expand_template(index_template, ["channel_id"])} AS channel_slot,
        (SELECT 4 + count(*) FROM vocabulary)::INT AS feature_count
    FROM filled WHERE {transform_filter}"""


FEATURE_MATRIX = _build_encoding_query("TRUE", "TRUE")
NEWLY_ENCODED_PAYMENTS = _build_encoding_query(
    "loaded_at < '2025-03-01'", "loaded_at >= '2025-03-01'"
)

FEATURE_NAMES = f"""
SELECT unnest(range(4))::INT AS feature_position, unnest({list(_SCALED_COLUMNS)}) AS feature_name,
    unnest({list(_SCALED_COLUMNS)}) AS source_column
UNION ALL
SELECT slot, source_column || '_' || category, source_column FROM {_vocabulary("payments")}"""

_DATE_PARTS = ("hour", "day", "month", "year", "weekday")
_FREQUENCY_ENCODED_COLUMNS = ("provider_id", "product_category", "channel_id")
_FREQUENCY_ENCODING_TEMPLATE = "count(*) OVER (PARTITION BY @) / count(*) OVER ()"

CONTEXT_FEATURES = f"""
WITH dated AS (
    SELECT *, {expand_template("@(transaction_start_time) AS @_no", _DATE_PARTS[:-1])},
        isodow(transaction_start_time) - 1 AS weekday_no
    FROM payments),
filled AS (
    SELECT transaction_id, loaded_at,
        {expand_template("coalesce(@_no, (SELECT median(@_no) FROM dated)) AS @_no", _DATE_PARTS)},
        {expand_template(f"coalesce(@, {most_frequent_value('@', 'payments')}) AS @", _FREQUENCY_ENCODED_COLUMNS)}
    FROM dated)
SELECT transaction_id, loaded_at, {expand_template(f"{z_score('@_no')} AS @_z", _DATE_PARTS)},
    {expand_template(_FREQUENCY_ENCODING_TEMPLATE, ["provider_id"])} AS provider_share,
    {expand_template(_FREQUENCY_ENCODING_TEMPLATE, ["product_category"])} AS category_share,
    {expand_template(_FREQUENCY_ENCODING_TEMPLATE, ["channel_id"])} AS channel_share,
    {expand_template(_FREQUENCY_ENCODING_TEMPLATE, ["provider_id, product_category"])} AS provider_category_share
FROM filled"""
