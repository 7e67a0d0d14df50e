"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from riskloom.schema import MODEL_FEATURES

TEXT_COLUMNS = (
    "transaction_id",
    "batch_id",
    "account_id",
    "subscription_id",
    "customer_id",
    "currency_code",
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
)
NUMERIC_COLUMNS = (
    "country_code",
    "amount",
    "gross_value",
    "pricing_strategy",
    "fraud_result",
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each name, substituting it for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union_from_template(template: str, names: Iterable[str]) -> str:
    """Render the query template for each name and combine the results in a UNION ALL subquery."""
    return f"({expand_template(f'({template})', names, ' UNION ALL ')})"


def nullif_nan(value: str) -> str:
    """Return SQL that casts ``value`` to a double and replaces NaN with null."""
    return f"if(isnan({value}::DOUBLE), NULL, {value}::DOUBLE)"


def cents(value: str) -> str:
    """Return SQL that rounds to cents: round the double 100 * value half to even, divide by 100."""
    scaled = f"(100 * ({value})::DOUBLE)"
    return (
        f"(if(abs({scaled} % 1) = 0.5, 2 * round({scaled} / 2), round({scaled})) / 100)"
    )


def days(start: str, end: str) -> str:
    """Return SQL for the number of whole 24-hour periods from ``start`` to a later ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 when the denominator is zero."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def most_frequent_value(column: str, source: str) -> str:
    """Build a subquery for the column's mode, breaking ties by the smallest value."""
    return f"""(SELECT {column} FROM {source} WHERE {column} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def z_score(value: str) -> str:
    """Return SQL for the z-score of ``value`` over all rows, defaulting to 0 when undefined."""
    return f"""coalesce(if(min({value}) OVER () < max({value}) OVER (),
        ({value} - avg({value}) OVER ()) / stddev_pop({value}) OVER (), 0), 0)"""


def build_histogram_query(
    source: str, group_by: str, bins: int, count_alias: str
) -> str:
    """Build a query for an equal-width histogram of column ``x`` per group."""
    return f"""
    WITH vals AS (SELECT {group_by}, x::DOUBLE AS x FROM {source} WHERE x IS NOT NULL),
    ranges AS (
        SELECT {group_by}, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
            max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM vals GROUP BY 1),
    counts AS (
        SELECT {group_by}, least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1})::INT AS bin_no,
            count(*) AS n
        FROM vals JOIN ranges USING ({group_by}) GROUP BY ALL),
    bins AS (SELECT *, unnest(range({bins}))::INT AS bin_no FROM ranges)
    SELECT {group_by}, bin_no, lo + bin_no * (hi - lo) / {bins} AS bin_start,
        (hi - lo) / {bins} AS bin_width, coalesce(n, 0) AS {count_alias}
    FROM bins LEFT JOIN counts USING ({group_by}, bin_no)"""


def build_summary_stats_query(source: str, group_by: str) -> str:
    """Build a query for the count, mean, stddev, min, max and quartiles of ``x`` per group."""
    return f"""
    SELECT {group_by}, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM {source} GROUP BY ALL"""


def box_stats(source: str, group_by: str) -> str:
    """Build a query for the quartiles, whiskers and outlier count of non-null ``x`` per group."""
    return f"""
    WITH vals AS (SELECT * FROM {source} WHERE x IS NOT NULL),
    boxed AS (
        SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM vals JOIN (
            SELECT {group_by}, quantile_cont(x, 0.25) AS q1, median(x) AS median_value,
                quantile_cont(x, 0.75) AS q3
            FROM vals GROUP BY ALL) USING ({group_by}))
    SELECT {group_by}, q1, median_value, q3, min(x) FILTER (inside) AS lower_whisker,
        max(x) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outlier_count
    FROM boxed GROUP BY ALL"""


def build_rfm_query(
    source: str, snapshot_offset_days: int, amount_filter: str = "TRUE"
) -> str:
    """Build a per-customer RFM subquery, summing only the amounts that match ``amount_filter``."""
    max_timestamp = f"(SELECT max(transaction_start_time) FROM {source})"
    return f"""(
    SELECT customer_id, {days("max(transaction_start_time)", max_timestamp)} + {snapshot_offset_days} AS recency,
        count(*) AS frequency, coalesce(sum(amount) FILTER ({amount_filter}), 0) AS monetary
    FROM {source} WHERE customer_id IS NOT NULL GROUP BY 1)"""


PAYMENTS = f"""(SELECT * REPLACE ({nullif_nan("amount")} AS amount,
    {nullif_nan("gross_value")} AS gross_value) FROM payments)"""
NET_RFM = build_rfm_query(PAYMENTS, 1)
SPENDING_RFM = build_rfm_query(PAYMENTS, 30, "amount > 0")

_WEIGHT_TEMPLATE = (
    "(SELECT coalesce(max(weight), 0) FROM model_weights WHERE term = '@')"
)
SERVED_PROBABILITY = f"""1 / (1 + exp(-({expand_template(_WEIGHT_TEMPLATE, ["intercept"])}
    + {expand_template(f"{_WEIGHT_TEMPLATE} * coalesce({nullif_nan('@')}, 0)", MODEL_FEATURES, " + ")})))"""
