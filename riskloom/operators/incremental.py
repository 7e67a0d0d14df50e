"""Per-customer aggregates that can be updated incrementally from new payments."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import as_number, safe_ratio, sum_or_zero
from riskloom.operators.columns import aliased
from riskloom.operators.customers import spending, with_recency
from riskloom.schema import CUSTOMER, PAYMENT_TIME


def batch_totals(payments: DataFrame, batch_id: Column) -> DataFrame:
    """Compute partial aggregates per batch and customer.

    Payments with a null customer ID are included because they may have the latest timestamp.
    """
    amount = as_number("amount")
    aggregates = {
        "frequency": F.count("*"),
        "last_time": F.max(PAYMENT_TIME),
        "monetary": spending(amount),
        "amount_count": F.count(amount),
        "total_amount": sum_or_zero(amount),
        "squared_deviations": F.zeroifnull(F.var_pop(amount) * F.count(amount)),
        "min_amount": F.min(amount),
        "max_amount": F.max(amount),
    }
    return payments.groupBy(CUSTOMER, batch_id.alias("last_batch")).agg(
        *aliased(aggregates)
    )


def merge_totals(*parts: DataFrame) -> DataFrame:
    """Merge the partial aggregates of a few batches into one row per customer."""
    window = Window.partitionBy(CUSTOMER)
    mean = F.try_divide(
        F.sum("total_amount").over(window), F.sum("amount_count").over(window)
    )
    # Chan, Golub and LeVeque's parallel variance update avoids the catastrophic cancellation of a
    # naive sum of squares.
    between_ss = (F.try_divide("total_amount", "amount_count") - mean) ** 2 * F.col(
        "amount_count"
    )
    aggregates = {
        "last_batch": F.max("last_batch"),
        "frequency": F.sum("frequency"),
        "last_time": F.max("last_time"),
        "monetary": F.sum("monetary"),
        "amount_count": F.sum("amount_count"),
        "total_amount": F.sum("total_amount"),
        "squared_deviations": F.sum("squared_deviations") + sum_or_zero("_between"),
        "min_amount": F.min("min_amount"),
        "max_amount": F.max("max_amount"),
    }
    combined = reduce(DataFrame.unionByName, parts).withColumn("_between", between_ss)
    return combined.groupBy(CUSTOMER).agg(*aliased(aggregates))


def features_from_totals(totals: DataFrame) -> DataFrame:
    """Derive customer features from the totals, as of their latest timestamp."""
    variance = safe_ratio("squared_deviations", F.col("amount_count") - 1)
    return with_recency(totals).select(
        CUSTOMER,
        "frequency",
        "last_time",
        "recency",
        "monetary",
        "total_amount",
        F.try_divide("total_amount", "amount_count").alias("avg_amount"),
        "min_amount",
        "max_amount",
        F.sqrt(variance).alias("std_amount"),
        "last_batch",
    )
