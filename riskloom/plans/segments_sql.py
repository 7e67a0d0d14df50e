"""DuckDB SQL reference queries for the segment jobs."""

from riskloom.plans.inputs_sql import (
    NET_RFM,
    SPENDING_RFM,
    box_stats,
    cents,
    expand_template,
    build_histogram_query,
    union_from_template,
    z_score,
)
from riskloom.schema import RFM


def _join_segments(customers_sql: str) -> str:
    return f"""(SELECT * FROM {customers_sql} JOIN customer_segments USING (customer_id)
        WHERE segment IS NOT NULL)"""


CAPPED_POINTS = f"""
WITH customers AS {SPENDING_RFM},
quartiles AS (
    SELECT quantile_cont(monetary, 0.25) AS q1, quantile_cont(monetary, 0.75) AS q3 FROM customers),
capped AS (
    SELECT customer_id, frequency,
        coalesce(recency, (SELECT median(recency::DOUBLE) FROM customers)) AS recency,
        least(monetary, (SELECT q3 + 1.5 * (q3 - q1) FROM quartiles)) AS monetary_capped
    FROM customers)
SELECT customer_id, monetary_capped, ln(1 + monetary_capped) AS monetary_log,
    {expand_template(f"{z_score('@')} AS @_z", ["recency", "frequency", "monetary_log"])}
FROM capped"""

_POINTS = f"""(
    SELECT customer_id, {z_score("recency")} AS r, {z_score("ln(1 + frequency)")} AS f,
        {z_score("ln(if(monetary > -1, 1 + monetary, NULL))")} AS m
    FROM {NET_RFM})"""

SEGMENT_INERTIA = f"""
SELECT *, sum(inertia) OVER () AS total_inertia FROM (
    SELECT segment, count(*) AS customer_count, avg(r) AS centre_recency,
        avg(f) AS centre_frequency, avg(m) AS centre_monetary, sum(distance) AS inertia
    FROM (
        SELECT *, {expand_template("(@ - avg(@) OVER (PARTITION BY segment)) ** 2", "rfm", " + ")} AS distance
        FROM {_join_segments(_POINTS)})
    GROUP BY 1)"""

SEGMENT_PROFILES = "SELECT * FROM " + union_from_template(
    f"""SELECT segment, '@' AS measure, count(*) AS customer_count,
        {cents("avg(@)")} AS mean_value, {cents("stddev_samp(@)")} AS std_value,
        {cents("min(@)")} AS min_value, {cents("max(@)")} AS max_value
    FROM {_join_segments(NET_RFM)} GROUP BY 1""",
    RFM,
)

_POSITIVE_MAX_TEMPLATE = "(SELECT if(max(@) > 0, max(@), NULL) FROM customers)"
SEGMENT_RISK_BY_RATIO = f"""
WITH customers AS {_join_segments(SPENDING_RFM)}
SELECT *, row_number() OVER (ORDER BY risk_score DESC, segment) = 1 AS is_riskiest FROM (
    SELECT segment, count(*) AS customer_count,
        100 * count(*) / (SELECT count(*) FROM customers) AS customer_pct,
        avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
        median(monetary) AS median_monetary,
        0.5 * coalesce(avg_recency / {expand_template(_POSITIVE_MAX_TEMPLATE, ["recency"])}, 0)
            + 0.3 * coalesce(1 - avg_frequency / {expand_template(_POSITIVE_MAX_TEMPLATE, ["frequency"])}, 0)
            + 0.2 * coalesce(1 - median_monetary / {expand_template(_POSITIVE_MAX_TEMPLATE, ["monetary"])}, 0) AS risk_score
    FROM customers GROUP BY 1)"""

_SEGMENT_ZSCORE_TEMPLATE = """coalesce(
    (avg_@ - avg(avg_@) OVER ()) / nullif(stddev_samp(avg_@) OVER (), 0), 0) AS z_@"""
SEGMENT_RISK_BY_ZSCORE = f"""
WITH means AS (
    SELECT segment, {expand_template("avg(@) AS avg_@", RFM)} FROM {_join_segments(NET_RFM)} GROUP BY 1)
SELECT segment, avg_recency, avg_frequency, avg_monetary,
    0.4 * z_recency - 0.3 * z_frequency - 0.3 * z_monetary AS risk_score,
    row_number() OVER (ORDER BY risk_score DESC, segment) = 1 AS is_riskiest,
    row_number() OVER (ORDER BY avg_recency DESC NULLS LAST, segment) = 1 AS is_most_dormant
FROM (SELECT *, {expand_template(_SEGMENT_ZSCORE_TEMPLATE, RFM)} FROM means)"""

REBALANCED_SEGMENT_LABELS = f"""
WITH labelled AS (
    SELECT customer_id, segment, recency, frequency, is_riskiest::INT AS first_label
    FROM {_join_segments(SPENDING_RFM)} JOIN ({SEGMENT_RISK_BY_RATIO}) USING (segment)),
marked AS (
    SELECT customer_id,
        (recency / max(recency) OVER () + (1 - frequency / max(frequency) OVER ())) / 2 AS c
    FROM labelled WHERE first_label = 1),
kept AS (
    SELECT customer_id FROM marked WHERE c IS NOT NULL
    QUALIFY 5 * (count(*) OVER (ORDER BY c) - 1) >= 3 * (count(*) OVER () - 1))
SELECT customer_id, segment, first_label,
    if(5 * sum(first_label) OVER () > 3 * count(*) OVER (),
        (customer_id IN (SELECT * FROM kept))::INT, first_label) AS is_high_risk
FROM labelled"""

SEGMENT_RECENCY_HISTOGRAMS = build_histogram_query(
    f"(SELECT segment, recency AS x FROM {_join_segments(SPENDING_RFM)})",
    "segment",
    20,
    "customer_count",
)

SEGMENT_BOX_STATS = box_stats(
    union_from_template(
        f"SELECT segment, '@' AS measure, @::DOUBLE AS x FROM {_join_segments(NET_RFM)}",
        RFM,
    ),
    "segment, measure",
)

SEGMENT_DENSITY_GRIDS = f"""
WITH vals AS (
    SELECT customer_id, segment, unnest([1, 2, 3]) AS place,
        unnest(['recency', 'frequency_log', 'monetary_log']) AS measure,
        unnest([recency, ln(1 + frequency), sign(monetary) * ln(1 + abs(monetary))]) AS x
    FROM {_join_segments(NET_RFM)}),
binned AS (
    SELECT *, least(floor(20 * (x - lo) / extent), 19)::INT AS bin, lo + bin * extent / 20 AS start
    FROM vals JOIN (
        SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
            if(min(x) = max(x), 1, max(x) - min(x)) AS extent
        FROM vals GROUP BY 1) USING (measure)
    WHERE x IS NOT NULL)
SELECT a.segment, a.measure AS x_measure, a.bin AS x_bin, a.start AS x_start,
    b.measure AS y_measure, b.bin AS y_bin, b.start AS y_start, count(*) AS customer_count
FROM binned a JOIN binned b ON a.customer_id = b.customer_id AND a.place < b.place
GROUP BY ALL"""
