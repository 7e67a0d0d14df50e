"""DuckDB reference queries for the customer jobs."""

from collections.abc import Callable, Sequence

from riskloom.plans import inputs_sql
from riskloom.plans.inputs_sql import (
    PAYMENTS,
    cents,
    days,
    expand_template,
    build_histogram_query,
    union_from_template,
)
from riskloom.schema import PROFILE_CATEGORIES, RFM


def build_profiles_query(
    source: str,
    categories: Sequence[str] = PROFILE_CATEGORIES,
    money: Callable[[str], str] = cents,
) -> str:
    """Build the customer profile query for ``source``, applying ``money`` to amount aggregates."""
    aggregates = {
        "sum": "sum",
        "mean": "avg",
        "std": "stddev_samp",
        "min": "min",
        "max": "max",
    }
    amount_stats = ", ".join(
        f"coalesce({money(f'{function}(amount)')}, 0) AS amount_{name}"
        for name, function in (aggregates | {"median": "median"}).items()
    )
    mode_join_template = """LEFT JOIN (
        SELECT customer_id, first(@ ORDER BY n DESC, @) AS most_common_@
        FROM (SELECT customer_id, @, count(*) AS n FROM source WHERE @ IS NOT NULL GROUP BY ALL)
        GROUP BY 1) USING (customer_id)"""
    return f"""
    WITH source AS {source}
    SELECT * FROM (
        SELECT customer_id, count(amount) AS amount_count, {amount_stats},
            min(transaction_start_time) AS date_min, max(transaction_start_time) AS date_max,
            count(transaction_start_time) AS date_count,
            coalesce({days("date_max", "(SELECT max(transaction_start_time) FROM source)")}, 0)
                AS days_since_last_transaction,
            coalesce({days("date_min", "date_max")} / date_count, 0) AS transaction_frequency_days
        FROM source WHERE customer_id IS NOT NULL GROUP BY 1)
    {expand_template(mode_join_template, categories, " ")}"""


_RECENCY = days(
    "max(transaction_start_time)", "(SELECT max(transaction_start_time) FROM payments)"
)
_BY_CUSTOMER = f"FROM {PAYMENTS} WHERE customer_id IS NOT NULL GROUP BY 1"

CUSTOMER_FEATURES = f"""
SELECT customer_id, {_RECENCY} AS recency, count(*) AS frequency,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS monetary, avg(amount) AS avg_amount,
    coalesce(stddev_samp(amount), 0) AS std_amount, max(amount) AS max_amount,
    min(amount) AS min_amount, count(*) AS transaction_count,
    coalesce(sum(amount), 0) AS total_amount
{_BY_CUSTOMER}"""

NET_RFM = f"SELECT * FROM {inputs_sql.NET_RFM}"

REFRESHED_RECENCY = f"""
SELECT customer_id, frequency IS NOT NULL AS seen, if(seen, recency, 180) AS recency
FROM customer_labels LEFT JOIN {inputs_sql.SPENDING_RFM} USING (customer_id)"""

CUSTOMER_PROFILES = build_profiles_query(PAYMENTS)

CUSTOMER_SUMMARY = f"""
SELECT customer_id, min(transaction_start_time) AS transaction_start_time_min,
    max(transaction_start_time) AS transaction_start_time_max,
    count(transaction_start_time) AS transaction_start_time_count,
    coalesce({cents("sum(amount)")}, 0) AS amount_sum, {cents("avg(amount)")} AS amount_mean,
    {cents("stddev_samp(amount)")} AS amount_std, {cents("min(amount)")} AS amount_min,
    {cents("max(amount)")} AS amount_max
{_BY_CUSTOMER}"""

CUSTOMERS_BY_VALUE = f"""
SELECT *, row_number() OVER (ORDER BY net_amount DESC NULLS LAST, customer_id) AS sort_position
FROM (SELECT customer_id, {cents("sum(amount)")} AS net_amount {_BY_CUSTOMER})"""

_RAW_RFM_VALUES = union_from_template(
    f"SELECT '@' AS measure, @ AS x FROM {inputs_sql.NET_RFM}", RFM
)
_LOG_RFM_VALUES = union_from_template(
    f"SELECT '@_log', ln(if(@ > -1, 1 + @, NULL)) FROM {inputs_sql.NET_RFM}", RFM[1:]
)
RFM_DESCRIPTIONS = inputs_sql.build_summary_stats_query(_RAW_RFM_VALUES, "measure")
RFM_HISTOGRAMS = build_histogram_query(
    f"({_RAW_RFM_VALUES} UNION ALL {_LOG_RFM_VALUES})", "measure", 50, "customer_count"
)

_FEATURE_BLOCK_TEMPLATE = f"""(SELECT customer_id, count(*) AS @_count, sum(amount) AS @_sum FROM {PAYMENTS}
    WHERE customer_id IS NOT NULL AND if('@' = 'debit', amount > 0, amount < 0) GROUP BY 1)"""
MERGED_FEATURE_BLOCKS = f"""
WITH partner AS (
    SELECT client_ref AS customer_id, sum(n)::BIGINT AS partner_rows,
        first(merchant_category ORDER BY n DESC, merchant_category)
            FILTER (merchant_category IS NOT NULL) AS top_merchant_category
    FROM (SELECT client_ref, merchant_category, count(*) AS n FROM partner_feed GROUP BY ALL)
    WHERE client_ref IS NOT NULL GROUP BY 1)
SELECT customer_id,
    {expand_template("coalesce(@_count, 0) AS @_count, coalesce(@_sum, 0) AS @_sum", ["debit", "credit"])},
    coalesce(partner_rows, 0) AS partner_rows, top_merchant_category
FROM {expand_template(_FEATURE_BLOCK_TEMPLATE, ["debit", "credit"], " FULL JOIN ")} USING (customer_id)
FULL JOIN partner USING (customer_id)"""

FEATURES_AFTER_ALL_MONTHS = f"""
SELECT customer_id, frequency, last_time, recency, monetary, total_amount, avg_amount, min_amount,
    max_amount, std_amount, last_batch
FROM ({CUSTOMER_FEATURES}) JOIN (
    SELECT customer_id, max(transaction_start_time) AS last_time,
        date_trunc('month', max(loaded_at))::DATE AS last_batch
    {_BY_CUSTOMER}) USING (customer_id)"""

PAYMENT_INTERVAL_STATS = f"""
WITH gaps AS (
    SELECT customer_id, transaction_start_time AS moment,
        (epoch_us(moment) - lag(epoch_us(transaction_start_time))
            OVER (PARTITION BY customer_id ORDER BY transaction_start_time)) / 1e6 AS gap
    FROM payments WHERE customer_id IS NOT NULL)
SELECT customer_id, count(moment) AS timed_payments,
    {days("min(moment)", "max(moment)")} AS tenure_days, avg(gap) AS gap_mean,
    median(gap) AS gap_median, max(gap) AS gap_max, stddev_samp(gap) AS gap_std,
    gap_std / nullif(gap_mean, 0) AS gap_variation
FROM gaps GROUP BY 1"""
