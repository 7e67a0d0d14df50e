"""Jobs that clean the payments and encode them as model features."""

from itertools import count

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.temporal import time_literal
from riskloom.operators import encoding, profiling
from riskloom.operators.cleaning import Imputation, Limits, filter_iqr_outliers
from riskloom.operators.columns import columns_of_kind
from riskloom.operators.context import SHARES, with_context_features
from riskloom.operators.customers import customer_profile, with_rounded_amounts
from riskloom.operators.encoding import PAYMENT_NUMBERS, PAYMENT_SLOTS, FeatureEncoder
from riskloom.schema import AMOUNT_FEATURES, CUSTOMER, PAYMENT_TIME
from riskloom.sources.tables import read_table, write_csv, write_reports, write_table
from riskloom.sources.workspace import (
    resolve_output_dir,
    create_local_dataframe,
    materialize,
)

# A payment can be loaded more than once, so identifying a row requires a composite key.
_PAYMENT_KEY_COLUMNS = ("transaction_id", "loaded_at")


def impute_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing payment values using the strategy for each column's data type."""
    payments = read_table(spark, data_dir, "payments")
    return Imputation.learn(payments).apply(payments)


def trim_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments whose amount is within the IQR fences."""
    payments = read_table(spark, data_dir, "payments").select(
        *_PAYMENT_KEY_COLUMNS, CUSTOMER, "amount"
    )
    return filter_iqr_outliers(payments, "amount")


def clipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training profiles' 1st and 99th percentile limits and clipped value counts."""
    profiles = read_table(spark, data_dir, "training_profiles")
    return Limits.at_quantiles(profiles, AMOUNT_FEATURES).report(profiles)


def preprocess_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing payment values, build customer profiles and clip their outliers.

    Writes ``customers.csv``, ``filled_payments.csv`` and ``reports`` on the changes and any
    remaining nulls or duplicates. Returns the customer table.
    """
    job_dir = resolve_output_dir(spark, "preprocess_customers", output_dir)
    payments = read_table(spark, data_dir, "payments")
    imputation = Imputation.learn(payments)
    imputed_payments = imputation.apply(payments)
    customers_path = f"{job_dir}/customers.csv"
    payments_path = f"{job_dir}/filled_payments.csv"
    profiles, _ = run_concurrently(
        spark,
        lambda: materialize(with_rounded_amounts(customer_profile(imputed_payments))),
        lambda: write_csv(imputed_payments, payments_path),
    )
    limits = Limits.at_quantiles(profiles, columns_of_kind(profiles, "number"))
    customers = limits.apply(profiles)
    write_csv(customers, customers_path)
    outputs = [
        ("customers", customers.count(), len(customers.columns), customers_path),
        (
            "filled_payments",
            imputation.row_count,
            len(imputed_payments.columns),
            payments_path,
        ),
    ]
    write_reports(
        spark,
        job_dir,
        outputs=create_local_dataframe(
            spark, outputs, "output string, rows long, columns int, path string"
        ),
        filled=imputation.report(spark),
        clipped=limits.report(profiles),
        remaining_nulls=profiling.missing_report(profiling.table_overview(customers)),
        repeated_customers=profiling.duplicate_count(customers),
    )
    return customers


def build_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    include_calendar: bool = False,
) -> DataFrame:
    """Encode each payment as a vector of standardized numeric and one-hot categorical features.

    ``include_calendar`` adds the hour, day, month, year and weekday as numeric features. Writes
    ``matrix`` and ``feature_names``. Returns each vector's numeric values and one-hot indices.
    """
    job_dir = resolve_output_dir(spark, "build_feature_matrix", output_dir)
    payments = read_table(spark, data_dir, "payments")
    encoder = FeatureEncoder.fit(payments, include_calendar=include_calendar)
    vectors = encoder.with_vectors(encoder.encode(payments, _PAYMENT_KEY_COLUMNS))
    return _write_feature_matrix(vectors, encoder.feature_names(), job_dir)


def build_context_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append calendar features and frequency-encoded categories to the payment vectors.

    Writes the extended ``matrix`` and its ``feature_names``. Returns the added features.
    """
    job_dir = resolve_output_dir(spark, "build_context_features", output_dir)
    payments = read_table(spark, data_dir, "payments")
    encoder = FeatureEncoder.fit(payments)
    enriched, context_columns = with_context_features(payments, encoder)
    base_vectors = encoder.with_vectors(
        encoder.encode(enriched, [*_PAYMENT_KEY_COLUMNS, *context_columns])
    )
    assembler = VectorAssembler(
        inputCols=["plain", *context_columns], outputCol="features"
    )
    vectors = assembler.transform(base_vectors.withColumnRenamed("features", "plain"))
    base_names = encoder.feature_names()
    source_columns = [
        ", ".join(SHARES.get(name, [PAYMENT_TIME])) for name in context_columns
    ]
    context_names = create_local_dataframe(
        spark,
        zip(count(encoder.feature_count), context_columns, source_columns),
        base_names.schema,
    )
    matrix = vectors.select(*_PAYMENT_KEY_COLUMNS, *context_columns, "features")
    return _write_feature_matrix(matrix, base_names.union(context_names), job_dir)


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature name and source column for each index of the payment feature vector."""
    payments = read_table(spark, data_dir, "payments")
    vocabulary = encoding.fit_vocabulary(
        payments, list(PAYMENT_SLOTS), len(PAYMENT_NUMBERS)
    )
    return encoding.feature_names(PAYMENT_NUMBERS, vocabulary)


def encode_new_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: str = "2025-03-01",
) -> DataFrame:
    """Encode payments loaded on or after ``since`` with an encoder fitted on earlier payments.

    Saves the ``encoder`` and reloads it before encoding, as a downstream job would.
    """
    encoder_path = (
        f"{resolve_output_dir(spark, 'encode_new_payments', output_dir)}/encoder"
    )
    payments = read_table(spark, data_dir, "payments")
    is_historical = F.col("loaded_at") < time_literal(since)
    FeatureEncoder.fit(payments.filter(is_historical)).save(encoder_path)
    return FeatureEncoder.load(spark, encoder_path).encode(
        payments.filter(~is_historical), _PAYMENT_KEY_COLUMNS
    )


def _write_feature_matrix(
    vectors: DataFrame, names: DataFrame, output_dir: str
) -> DataFrame:
    matrix, _ = run_concurrently(
        vectors.sparkSession,
        lambda: write_table(vectors, f"{output_dir}/matrix"),
        lambda: write_table(
            names.orderBy("feature_position"), f"{output_dir}/feature_names"
        ),
    )
    return matrix.drop("features")
