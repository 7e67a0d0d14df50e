"""Data profiling: table size, missing values, duplicates and volumes.

Only nulls count as missing values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import (
    indicator,
    number_literal,
    safe_ratio,
    sum_or_zero,
)
from riskloom.operators.columns import aliased, column_kind, summarize, summary_structs
from riskloom.operators.ordering import top_rows
from riskloom.operators.quantiles import compute_column_quantiles
from riskloom.schema import CLASSES, CUSTOMER, PAYMENT_TIME
from riskloom.sources.workspace import settle

ALL_COLUMNS = "*"

# Values of these types are equal if and only if their string representations are equal.
_LOSSLESS_STRING_TYPES = (
    "string",
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "timestamp_ntz",
)


def table_overview(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, kind, non-null count and the table size."""
    return summarize(rows, overview_structs(rows))


def overview_structs(rows: DataFrame) -> Column:
    """Build the aggregate expression that produces the rows of ``table_overview``."""
    return summary_structs(
        {name: F.col(name) for name in rows.columns},
        lambda name, value: {
            "column_position": F.lit(rows.columns.index(name) + 1),
            "column_kind": F.lit(column_kind(rows.schema[name].dataType)),
            "row_count": F.count("*"),
            "column_count": F.lit(len(rows.columns)),
            "non_null_count": F.count(value),
        },
    )


def missing_report(overview: DataFrame) -> DataFrame:
    """Rank the columns with nulls in a ``table_overview`` result, adding a ``*`` total row."""
    null_count = F.sum(F.col("row_count") - F.col("non_null_count"))
    is_column_row = F.col("column_name").isNotNull()
    rank_window = Window.partitionBy(is_column_row).orderBy(
        F.desc("missing_count"), "column_name"
    )
    return (
        overview.rollup("column_name")
        .agg(
            null_count.alias("missing_count"),
            safe_ratio(100.0 * null_count, F.sum("row_count")).alias("missing_pct"),
        )
        .filter(~is_column_row | (F.col("missing_count") > 0))
        .withColumn("gap_rank", F.when(is_column_row, F.row_number().over(rank_window)))
        .fillna({"column_name": ALL_COLUMNS})
    )


def duplicate_count(rows: DataFrame) -> DataFrame:
    """Count all rows, and exact duplicates beyond each first occurrence.

    Rows are compared by SHA-256 hash, so that a digest is shuffled instead of the full row.
    """
    fingerprint_counts = rows.groupBy(_row_fingerprint(rows)).agg(
        F.count("*").alias("_copies")
    )
    return fingerprint_counts.agg(
        sum_or_zero("_copies").alias("row_count"),
        sum_or_zero(F.col("_copies") - 1).alias("duplicate_rows"),
    )


def _row_fingerprint(rows: DataFrame) -> list[Column]:
    """Return a hash of the columns that cast losslessly to string, then the others unchanged."""
    string_cols, other_cols = [], []
    for name, dtype in rows.dtypes:
        if dtype in _LOSSLESS_STRING_TYPES:
            string_cols.append(F.col(name).cast("string"))
        elif dtype in ("double", "float"):
            # Adding zero normalizes -0.0 to 0.0.
            string_cols.append((F.col(name) + 0.0).cast("string"))
        else:
            other_cols.append(F.col(name))
    # Length prefixes keep nulls and column boundaries unambiguous after concatenation.
    lengths = [F.coalesce(F.octet_length(column), F.lit(-1)) for column in string_cols]
    return [F.unhex(F.sha2(F.concat_ws(",", *lengths, *string_cols), 256)), *other_cols]


def class_balance(rows: DataFrame, flag_col: str) -> DataFrame:
    """Return each class's row count and percentage for a 0/1 flag.

    Percentages are relative to all rows, including those with a null flag.
    """
    return summarize(rows, class_balance_structs(flag_col))


def class_balance_structs(flag_col: str) -> Column:
    """Build the aggregate expression that produces the rows of ``class_balance``."""
    return summary_structs(
        {(flag_col, value): F.col(flag_col) == value for value in CLASSES},
        lambda _, in_class: {
            "row_count": F.count_if(in_class),
            "row_pct": safe_ratio(100.0 * F.count_if(in_class), F.count("*")),
        },
        key_names=("flag_name", "flag_value"),
    )


def payment_summary(payments: DataFrame) -> DataFrame:
    """Return a one-row summary of size, time range, customers, accounts, fraud rate and nulls."""
    has_nulls = [indicator(F.count(name) < F.count("*")) for name in payments.columns]
    summary_df = payments.agg(
        F.count("*").alias("row_count"),
        F.min(PAYMENT_TIME).alias("first_time"),
        F.max(PAYMENT_TIME).alias("last_time"),
        F.count_if(F.col("fraud_result") == 1).alias("fraud_count"),
        sum(has_nulls).alias("columns_with_gaps"),
    )
    # Count distinct IDs separately to avoid shuffling all the aggregation buffers above per ID.
    distinct_counts = payments.agg(
        F.array(F.count_distinct(CUSTOMER), F.count_distinct("account_id"))
    )
    return summary_df.withColumn("ids", distinct_counts.scalar()).select(
        "row_count",
        F.lit(len(payments.columns)).alias("column_count"),
        "first_time",
        "last_time",
        F.col("ids")[0].alias("customer_count"),
        F.col("ids")[1].alias("account_count"),
        safe_ratio(100.0 * F.col("fraud_count"), "row_count").alias("fraud_pct"),
        "columns_with_gaps",
    )


def volume_by(
    payments: DataFrame, key_name: str, key: Column, **extra_aggs: Column
) -> DataFrame:
    """Compute ``payment_count`` and any extra aggregates per non-null key. Supports streaming."""
    return (
        payments.filter(key.isNotNull())
        .groupBy(key.alias(key_name))
        .agg(F.count("*").alias("payment_count"), *aliased(extra_aggs))
    )


def daily_volume(
    payments: DataFrame, time_col: str = PAYMENT_TIME, **extra_aggs: Column
) -> DataFrame:
    """Count payments per calendar date, omitting dates with no payments."""
    return volume_by(
        payments, "transaction_date", F.col(time_col).cast("date"), **extra_aggs
    )


def hourly_volume(payments: DataFrame, time_col: str = PAYMENT_TIME) -> DataFrame:
    """Count payments per hour of day, omitting hours with no payments."""
    return volume_by(payments, "transaction_hour", F.hour(time_col))


def compute_daily_and_hourly_volume(
    payments: DataFrame, time_col: str = PAYMENT_TIME
) -> list[DataFrame]:
    """Compute daily and hourly payment counts in a single scan."""
    time_keys = {
        "transaction_date": F.col(time_col).cast("date"),
        "transaction_hour": F.hour(time_col),
    }
    counts = settle(
        payments.dropna(subset=time_col).groupBy(*aliased(time_keys)).count()
    )
    return [
        counts.groupBy(key).agg(F.sum("count").alias("payment_count"))
        for key in time_keys
    ]


def count_payments_per_customer(
    payments: DataFrame, customer_col: str = CUSTOMER
) -> DataFrame:
    """Count payments per non-null customer ID."""
    return volume_by(payments, CUSTOMER, F.col(customer_col))


def compute_activity_stats(payment_counts: DataFrame) -> DataFrame:
    """Summarize ``count_payments_per_customer`` output in one row, scanning it several times."""
    [median] = compute_column_quantiles(payment_counts, "payment_count", 0.5)
    return payment_counts.agg(
        F.count("*").alias("customer_count"),
        F.avg("payment_count").alias("mean_payments"),
        number_literal(median).alias("median_payments"),
        F.stddev_samp("payment_count").alias("std_payments"),
        F.min("payment_count").alias("min_payments"),
        F.max("payment_count").alias("max_payments"),
    )


def top_customers(payment_counts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top customers from ``count_payments_per_customer``, breaking ties by lowest ID."""
    return top_rows(
        payment_counts, [F.desc("payment_count"), CUSTOMER], limit, "customer_rank"
    )
