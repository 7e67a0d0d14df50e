"""Aggregate transactions into one row per customer.

Transactions with a null customer ID are not attributed to any customer, but still count towards
the table's latest timestamp, which is the reference time for recency.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import (
    as_number,
    round_half_even,
    safe_ratio,
    sum_or_zero,
)
from riskloom.functions.temporal import elapsed_days, time_literal
from riskloom.operators.columns import (
    PAYMENT_ROLES,
    ColumnRoles,
    aliased,
    global_aggregate,
)
from riskloom.operators.frequencies import modes_by_group
from riskloom.operators.joins import join_summary, recode
from riskloom.operators.quantiles import compute_grouped_quantiles
from riskloom.schema import AMOUNT_FEATURES, CUSTOMER, PROFILE_CATEGORIES, RFM
from riskloom.sources.workspace import materialize, settle

# Exact medians and modes hold a customer's values in one buffer. Customers with more transactions
# than this are treated as hot keys and profiled from distributed value counts instead.
HOT_CUSTOMER_ROWS = 20_000


def _latest_time(transactions: DataFrame, roles: ColumnRoles) -> Column:
    return global_aggregate(transactions, F.max(roles.time))


def spending(amount: Column) -> Column:
    """Return an aggregate that sums positive amounts, excluding refunds and commissions."""
    return sum_or_zero(F.when(amount > 0, amount))


def _amount_statistics(amount: Column) -> dict[str, Column]:
    return {
        "amount_sum": sum_or_zero(amount),
        "amount_mean": F.avg(amount),
        "amount_std": F.stddev_samp(amount),
        "amount_min": F.min(amount),
        "amount_max": F.max(amount),
    }


def customer_totals(
    transactions: DataFrame, roles: ColumnRoles = PAYMENT_ROLES
) -> DataFrame:
    """Compute the latest timestamp, frequency, spending and amount statistics per customer.

    Supports streaming DataFrames. The null customer ID also gets a row, so the table's latest
    timestamp can be derived from the result.
    """
    amount = as_number(roles.amount)
    aggregates = {
        "last_time": F.max(roles.time),
        "frequency": F.count("*"),
        "monetary": spending(amount),
        "avg_amount": F.avg(amount),
        "std_amount": F.zeroifnull(F.stddev_samp(amount)),
        "max_amount": F.max(amount),
        "min_amount": F.min(amount),
        "transaction_count": F.count("*"),
        "total_amount": sum_or_zero(amount),
    }
    return transactions.groupBy(F.col(roles.customer).alias(CUSTOMER)).agg(
        *aliased(aggregates)
    )


def with_recency(totals: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Drop null customer IDs and add ``recency``, the whole days from ``last_time`` to ``as_of``.

    ``as_of`` defaults to the maximum ``last_time``. That is computed eagerly, so ``totals`` should
    be materialized.
    """
    if as_of is None:
        as_of = time_literal(totals.agg(F.max("last_time").cast("string")).first()[0])
    recency = elapsed_days("last_time", as_of).alias("recency")
    return totals.dropna(subset=CUSTOMER).select(
        CUSTOMER, recency, *totals.drop(CUSTOMER).columns
    )


def customer_features(
    transactions: DataFrame, roles: ColumnRoles = PAYMENT_ROLES
) -> DataFrame:
    """Compute recency, frequency, spending and amount statistics as of the latest transaction."""
    totals = customer_totals(transactions, roles)
    return with_recency(totals, _latest_time(transactions, roles)).drop("last_time")


def net_rfm(features: DataFrame, *keep_cols: str, days_after: int = 1) -> DataFrame:
    """Return RFM as in ``spending_rfm``, but with monetary value net of refunds."""
    net_features = features.withColumn("monetary", F.col("total_amount"))
    return spending_rfm(net_features, *keep_cols, days_after=days_after)


def spending_rfm(
    features: DataFrame, *keep_cols: str, days_after: int = 30
) -> DataFrame:
    """Return spending-based RFM from ``customer_features``, as of ``days_after`` days later."""
    shifted = features.withColumn("recency", F.col("recency") + days_after)
    return shifted.select(CUSTOMER, *keep_cols, *RFM)


def refresh_recency(
    customers: DataFrame,
    transactions: DataFrame,
    roles: ColumnRoles = PAYMENT_ROLES,
    days_after: int = 30,
    unseen_recency: int = 180,
) -> DataFrame:
    """Recompute ``recency`` and ``seen``; customers without transactions get ``unseen_recency``."""
    updates = spending_rfm(
        customer_features(transactions, roles), days_after=days_after
    )
    updates = updates.select(CUSTOMER, F.lit(True).alias("seen"), "recency")
    is_seen = F.col("seen").isNotNull()
    recency = F.when(is_seen, F.col("recency")).otherwise(unseen_recency)
    joined = customers.drop("seen", "recency").join(updates, CUSTOMER, "left")
    return joined.withColumns({"seen": is_seen, "recency": recency})


def customer_summary(
    transactions: DataFrame, roles: ColumnRoles = PAYMENT_ROLES
) -> DataFrame:
    """Compute each customer's activity period and amount statistics.

    Amounts are rounded to two decimal places. Undefined statistics stay null.
    """
    time_aggs = {
        f"{roles.time}_min": F.min(roles.time),
        f"{roles.time}_max": F.max(roles.time),
        f"{roles.time}_count": F.count(roles.time),
    }
    amount_aggs = _amount_statistics(as_number(roles.amount))
    rounded = {name: round_half_even(value) for name, value in amount_aggs.items()}
    valid_df = transactions.filter(F.col(roles.customer).isNotNull())
    return valid_df.groupBy(F.col(roles.customer).alias(CUSTOMER)).agg(
        *aliased(time_aggs | rounded)
    )


def customer_profile(
    transactions: DataFrame,
    roles: ColumnRoles = PAYMENT_ROLES,
    categories: Sequence[str] = PROFILE_CATEGORIES,
    bulk_rows: int = HOT_CUSTOMER_ROWS,
) -> DataFrame:
    """Compute amount statistics, date statistics and categorical modes per customer.

    Undefined numeric values are 0; undefined timestamps and strings stay null. Nothing is rounded.
    Amount and date statistics are omitted if their role is unset, and if no features remain, the
    profile holds only ``transaction_count``. The input is scanned twice, or three times if any
    customer has more than ``bulk_rows`` transactions.
    """
    df = transactions.select(
        F.col(roles.customer).alias(CUSTOMER),
        (F.col(roles.time) if roles.time else time_literal(None)).alias("_time"),
        as_number(roles.amount or F.lit(None)).alias("_amount"),
        *categories,
    )
    valid_df = df.dropna(subset=CUSTOMER)
    if not (roles.time or roles.amount or categories):
        return valid_df.groupBy(CUSTOMER).agg(F.count("*").alias("transaction_count"))

    mode_aliases = {name: f"most_common_{name}" for name in categories}
    latest_times = settle(_latest_times_of_hot_customers(df, bulk_rows))
    hot_keys = latest_times.dropna(subset=CUSTOMER).select(
        CUSTOMER, F.lit(True).alias("_is_bulk")
    )
    if hot_keys.isEmpty():
        profiles = _profile_single_shuffle(valid_df, mode_aliases)
    else:
        flagged = join_summary(valid_df, hot_keys, [CUSTOMER])
        is_hot = F.col("_is_bulk").isNotNull()
        profiles = _profile_single_shuffle(
            flagged.filter(~is_hot), mode_aliases
        ).unionByName(
            _profile_from_counts(materialize(flagged.filter(is_hot)), mode_aliases)
        )

    columns = [CUSTOMER]
    if roles.amount:
        columns += [F.zeroifnull(name).alias(name) for name in AMOUNT_FEATURES]
    if roles.time:
        active_days = elapsed_days("date_min", "date_max")
        recency_days = elapsed_days(
            "date_max", global_aggregate(latest_times, F.max("_time"))
        )
        columns += [
            "date_min",
            "date_max",
            "date_count",
            F.zeroifnull(recency_days).alias("days_since_last_transaction"),
            safe_ratio(active_days, "date_count").alias("transaction_frequency_days"),
        ]
    return profiles.select(*columns, *mode_aliases.values())


def _latest_times_of_hot_customers(df: DataFrame, bulk_rows: int) -> DataFrame:
    """Return the latest timestamp per hot customer, grouping all other rows under a null key."""
    counts = df.groupBy(CUSTOMER).agg(
        F.count("*").alias("_size"), F.max("_time").alias("_time")
    )
    hot_key = F.when(F.col("_size") > bulk_rows, F.col(CUSTOMER)).alias(CUSTOMER)
    return counts.groupBy(hot_key).agg(F.max("_time").alias("_time"))


def _mergeable_statistics() -> list[Column]:
    return aliased(
        {
            "amount_count": F.count("_amount"),
            **_amount_statistics(F.col("_amount")),
            "date_min": F.min("_time"),
            "date_max": F.max("_time"),
            "date_count": F.count("_time"),
        }
    )


def _profile_single_shuffle(df: DataFrame, mode_aliases: dict[str, str]) -> DataFrame:
    """Profile customers with a bounded row count in a single shuffle.

    Shuffles the raw rows, which are smaller than the partial aggregation buffers for medians and
    modes.
    """
    partitioned = df.repartition(CUSTOMER)
    return partitioned.groupBy(CUSTOMER).agg(
        *_mergeable_statistics(),
        F.median("_amount").alias("amount_median"),
        *(
            F.mode(source, deterministic=True).alias(name)
            for source, name in mode_aliases.items()
        ),
    )


def _profile_from_counts(df: DataFrame, mode_aliases: dict[str, str]) -> DataFrame:
    """Compute the same profiles as ``_profile_single_shuffle`` for hot customers.

    Shuffles by customer and value so that no task receives all of a customer's rows.
    """
    medians = compute_grouped_quantiles(df, [CUSTOMER], "_amount", amount_median=0.5)
    profiles = (
        df.groupBy(CUSTOMER)
        .agg(*_mergeable_statistics())
        .join(medians, CUSTOMER, "left")
    )
    if not mode_aliases:
        return profiles
    return profiles.join(modes_by_group(df, mode_aliases, [CUSTOMER]), CUSTOMER, "left")


def with_rounded_amounts(profiles: DataFrame) -> DataFrame:
    """Round the monetary columns to two decimal places."""
    monetary_cols = set(AMOUNT_FEATURES).intersection(profiles.columns) - {
        "amount_count"
    }
    return profiles.withColumns({name: round_half_even(name) for name in monetary_cols})


def with_category_codes(
    profiles: DataFrame,
    codes: DataFrame,
    categories: Sequence[str] = PROFILE_CATEGORIES,
) -> DataFrame:
    """Label-encode each mode column using the ``codes`` lookup table; unmatched values become 0."""
    source_cols = {f"most_common_{name}": name for name in categories}
    encoded = recode(
        profiles, codes.withColumnRenamed("category_code", "code"), source_cols
    )
    return encoded.fillna(0, list(source_cols))
