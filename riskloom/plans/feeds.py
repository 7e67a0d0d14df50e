"""Customer profiles from external feeds, whose columns are detected by name and may be missing."""

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.parsing import parse_number, parse_timestamp
from riskloom.operators import customers, frequencies
from riskloom.operators.columns import ColumnRoles, columns_of_kind, detect_roles
from riskloom.sources.tables import write_csv, write_reports
from riskloom.sources.workspace import (
    resolve_output_dir,
    create_local_dataframe,
    materialize,
)


def parse_time_and_amount(feed: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Parse the time and amount columns if they are strings; unparseable values become null."""
    parsers = {roles.time: parse_timestamp, roles.amount: parse_number}
    string_columns = columns_of_kind(feed, "text")
    return feed.withColumns(
        {name: parse(name) for name, parse in parsers.items() if name in string_columns}
    )


def profile_feed(
    feed: DataFrame, roles: ColumnRoles, max_categories: int = 5
) -> DataFrame:
    """Build customer profiles with rounded amounts.

    The first ``max_categories`` low-cardinality string columns are treated as categorical.
    """
    feed = parse_time_and_amount(feed, roles)
    category_columns = columns_of_kind(feed, "text", exclude=[roles.customer])
    if category_columns:
        low_cardinality_df = frequencies.distinct_counts(feed, category_columns).filter(
            "fits_profile"
        )
        category_columns = [
            row["column_name"] for row in low_cardinality_df.take(max_categories)
        ]
    return customers.with_rounded_amounts(
        customers.customer_profile(feed, roles, category_columns)
    )


def profile_feeds(
    spark: SparkSession, feeds: Mapping[str, DataFrame], output_dir: str | None = None
) -> DataFrame:
    """Build customer profiles from each feed's available time, amount and categorical columns.

    Writes ``<feed>.csv`` with the applicable columns, and a report of the column detected for each
    role (null if none). Returns the union of all profiles, with nulls for missing columns.
    """
    job_dir = resolve_output_dir(spark, "profile_feeds", output_dir)
    roles = {
        name: detect_roles(feed.columns, ["time", "amount"])
        for name, feed in feeds.items()
    }
    role_rows = [
        (name, *assignment)
        for name in feeds
        for assignment in asdict(roles[name]).items()
    ]
    schema = "feed string, role string, column_name string"
    write_reports(
        spark, job_dir, roles=create_local_dataframe(spark, role_rows, schema)
    )

    def write_profiles(name: str) -> DataFrame:
        profiles = materialize(profile_feed(feeds[name], roles[name]))
        write_csv(profiles, f"{job_dir}/{name}.csv")
        return profiles.select(F.lit(name).alias("feed"), "*")

    feed_profiles = run_concurrently(
        spark, *(partial(write_profiles, name) for name in feeds)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feed_profiles
    )
