"""DuckDB reference queries for the exploration jobs."""

from riskloom import schema
from riskloom.plans.inputs_sql import (
    NUMERIC_COLUMNS,
    PAYMENTS,
    TEXT_COLUMNS,
    build_summary_stats_query,
    expand_template,
    build_histogram_query,
    safe_divide,
    union_from_template,
)

_NUMERIC_VALUES = union_from_template(
    f"SELECT '@' AS column_name, @::DOUBLE AS x FROM {PAYMENTS}", NUMERIC_COLUMNS
)
_CATEGORY_COUNTS = union_from_template(
    """SELECT '@' AS column_name, @ AS category, count(*) AS row_count
    FROM payments WHERE @ IS NOT NULL GROUP BY @""",
    TEXT_COLUMNS,
)
_VALUES_WITH_FENCES = f"""(
    SELECT *, x BETWEEN lower_fence AND upper_fence AS inside FROM {_NUMERIC_VALUES} JOIN (
        SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
            q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
        FROM {_NUMERIC_VALUES} GROUP BY 1) USING (column_name))"""
_CUSTOMER_VOLUME = """(
    SELECT customer_id, count(*) AS payment_count
    FROM payments WHERE customer_id IS NOT NULL GROUP BY 1)"""

PAYMENT_CALENDAR = """
SELECT transaction_id, loaded_at, customer_id, transaction_start_time,
    transaction_start_time::DATE AS transaction_date,
    hour(transaction_start_time)::INT AS transaction_hour,
    day(transaction_start_time)::INT AS transaction_day,
    month(transaction_start_time)::INT AS transaction_month,
    year(transaction_start_time)::INT AS transaction_year,
    (isodow(transaction_start_time) - 1)::INT AS transaction_day_of_week
FROM payments"""

TABLE_OVERVIEW = "SELECT * FROM " + union_from_template(
    """SELECT '@' AS table_name, column_name, (cid + 1)::INT AS column_position,
        CASE type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'time' ELSE 'number' END
            AS column_kind,
        (SELECT count(*) FROM @) AS row_count, (count(*) OVER ())::INT AS column_count,
        non_null_count
    FROM pragma_table_info('@') JOIN (
        UNPIVOT (
            SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR = 'nan',
                NULL, COLUMNS(*))) AS '\\0' FROM @)
        ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) ON name = column_name""",
    ["payments", "partner_feed", "training_profiles"],
)

DUPLICATE_COUNTS = f"""
SELECT 'payments' AS table_name, count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {PAYMENTS})) AS duplicate_rows
FROM payments
UNION ALL
SELECT 'partner_feed', count(*),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM partner_feed))
FROM partner_feed"""

DATASET_SUMMARY = f"""
SELECT count(*) AS row_count, {len(schema.PAYMENTS)} AS column_count,
    min(transaction_start_time) AS first_time, max(transaction_start_time) AS last_time,
    count(DISTINCT customer_id) AS customer_count, count(DISTINCT account_id) AS account_count,
    {safe_divide("100 * count(*) FILTER (fraud_result = 1)", "count(*)")} AS fraud_pct,
    {expand_template("(count(@) < count(*))::INT", schema.PAYMENTS.names, " + ")} AS columns_with_gaps
FROM {PAYMENTS}"""

_NULL_COUNTS = union_from_template(
    f"SELECT '@' AS column_name, count(*) - count(@) AS missing, count(*) AS n FROM {PAYMENTS}",
    schema.PAYMENTS.names,
)
MISSING_VALUES = f"""
WITH gaps AS {_NULL_COUNTS}
SELECT column_name, missing AS missing_count, {safe_divide("100 * missing", "n")} AS missing_pct,
    (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS gap_rank
FROM gaps WHERE missing > 0
UNION ALL
SELECT '*', sum(missing)::BIGINT, {safe_divide("100 * sum(missing)", "sum(n)")}, NULL FROM gaps"""

NUMERIC_DESCRIPTIONS = build_summary_stats_query(_NUMERIC_VALUES, "column_name")

OUTLIERS = f"""
SELECT column_name, q1, q3, iqr, lower_fence, upper_fence,
    min(x) FILTER (inside) AS lower_whisker, max(x) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outlier_count,
    100 * count(*) FILTER (NOT inside) / nullif(count(x), 0) AS outlier_pct
FROM {_VALUES_WITH_FENCES} GROUP BY ALL"""

TRIMMED_HISTOGRAMS = build_histogram_query(
    f"(SELECT * FROM {_VALUES_WITH_FENCES} WHERE inside)",
    "column_name",
    50,
    "value_count",
)

AMOUNT_HISTOGRAMS = build_histogram_query(
    f"""(SELECT 'amount' AS measure, amount AS x FROM {PAYMENTS}
    UNION ALL SELECT 'amount_log', sign(amount) * ln(1 + abs(amount)) FROM {PAYMENTS})""",
    "measure",
    50,
    "value_count",
)

CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM {PAYMENTS} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in NUMERIC_COLUMNS
    for b in NUMERIC_COLUMNS
)

DISTINCT_COUNTS = "SELECT * FROM " + union_from_template(
    """SELECT '@' AS column_name, count(DISTINCT @) AS distinct_count,
        distinct_count BETWEEN 2 AND 30 AS fits_chart, distinct_count < 50 AS fits_profile
    FROM payments""",
    TEXT_COLUMNS,
)

TOP_CATEGORIES = f"""
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category))::INT
        AS value_rank,
    category, row_count
FROM {_CATEGORY_COUNTS}
QUALIFY value_rank <= 10 OR count(*) OVER (PARTITION BY column_name) <= 20"""

VALUE_SHARES = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY column_name) AS share
FROM {_CATEGORY_COUNTS} WHERE column_name IN {schema.PROFILE_CATEGORIES}"""

DAILY_VOLUME = """
SELECT transaction_start_time::DATE AS transaction_date, count(*) AS payment_count
FROM payments WHERE transaction_start_time IS NOT NULL GROUP BY 1"""

HOURLY_VOLUME = """
SELECT hour(transaction_start_time)::INT AS transaction_hour, count(*) AS payment_count
FROM payments WHERE transaction_start_time IS NOT NULL GROUP BY 1"""

CLASS_BALANCE = " UNION ALL ".join(
    f"""SELECT '{flag}' AS flag_name, {value} AS flag_value,
        count(*) FILTER ({flag} = {value}) AS row_count,
        {safe_divide("100 * row_count", "count(*)")} AS row_pct
    FROM {table}"""
    for table, flag in (
        ("payments", "fraud_result"),
        ("customer_labels", "is_high_risk"),
    )
    for value in (0, 1)
)

ACTIVITY_STATS = f"""
SELECT count(*) AS customer_count, avg(payment_count) AS mean_payments,
    quantile_cont(payment_count, 0.5) AS median_payments,
    stddev_samp(payment_count) AS std_payments, min(payment_count) AS min_payments,
    max(payment_count) AS max_payments
FROM {_CUSTOMER_VOLUME}"""

TOP_CUSTOMERS = f"""
SELECT (row_number() OVER (ORDER BY payment_count DESC, customer_id))::INT AS customer_rank, *
FROM {_CUSTOMER_VOLUME} QUALIFY customer_rank <= 5"""
