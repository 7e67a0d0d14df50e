"""Loaders for the customer-level inputs shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import customers
from riskloom.schema import CUSTOMER
from riskloom.sources.tables import load_or_build, read_table
from riskloom.sources.workspace import materialize


def load_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer features lazily for jobs that read them once. Unused columns are pruned."""
    return customers.customer_features(read_table(spark, data_dir, "payments"))


def load_rfm_features(
    spark: SparkSession, data_dir: str, joined_table: str | None = None
) -> DataFrame:
    """Compute the RFM input features in one scan of the payments and checkpoint them for reuse.

    If given, ``joined_table`` is left-joined and must have at most one row per customer.
    """
    totals = customers.customer_totals(read_table(spark, data_dir, "payments"))
    totals = totals.select(
        CUSTOMER, "last_time", "frequency", "monetary", "total_amount"
    )
    if joined_table:
        totals = totals.join(
            read_table(spark, data_dir, joined_table), CUSTOMER, "left"
        )
    return customers.with_recency(materialize(totals))


def load_or_build_customer_summary(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Load ``customer_summary`` from ``folder``, building it from the payments if it is missing."""
    return load_or_build(
        spark,
        f"{folder}/customer_summary",
        lambda: customers.customer_summary(read_table(spark, data_dir, "payments")),
    )
