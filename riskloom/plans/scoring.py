"""Jobs that score logged requests and customers with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.learning.families import LOGISTIC
from riskloom.learning.model_inputs import ModelInputValidator
from riskloom.learning.scoring import SCORE_COLUMNS, score_requests, score
from riskloom.learning.store import load_model, save_model
from riskloom.learning.training_set import TrainingSet
from riskloom.operators import requests
from riskloom.operators.customers import customer_profile, with_category_codes
from riskloom.schema import (
    CATEGORY_FEATURES,
    CUSTOMER,
    MODEL_FEATURES,
    PROFILE_CATEGORIES,
)
from riskloom.sources.tables import read_table, table_path, write_table
from riskloom.sources.workspace import resolve_output_dir, materialize


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request's validation status and its missing or invalid fields."""
    validated = requests.validate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return validated.select("request_id", "verdict", "missing_fields", "invalid_fields")


def score_requests_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score the valid logged requests, using the production model by default.

    Writes and returns ``scores``. Writes rejected requests and their reasons to ``quarantine``.
    """
    job_dir = resolve_output_dir(spark, "score_requests_batch", output_dir)
    model = load_model(spark, model_path or table_path(data_dir, "model_weights"))
    is_accepted = F.col("accepted")
    # Materialize so payloads are parsed once for both outputs. Keep only the rejected payloads.
    responses = materialize(
        score_requests(model, read_table(spark, data_dir, "score_requests")).withColumn(
            "payload", F.when(~is_accepted, F.col("payload"))
        )
    )
    scored = responses.filter(is_accepted).select(
        "request_id", "received_at", *SCORE_COLUMNS
    )
    rejected = responses.filter(~is_accepted).select(
        "request_id", "received_at", "reason", "payload"
    )
    scores, _ = run_concurrently(
        spark,
        lambda: write_table(scored, f"{job_dir}/scores"),
        lambda: write_table(rejected, f"{job_dir}/quarantine"),
    )
    return scores


def score_customer_book(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Score every paying customer, deriving the model's twelve features from the payments.

    Each ``most_common_*`` feature is passed to the model and returned as either a category code
    or a string, depending on the type the model expects.
    """
    model = load_model(spark, model_path or table_path(data_dir, "model_weights"))
    profiles = customer_profile(read_table(spark, data_dir, "payments"))
    input_types = ModelInputValidator.of(model).kinds
    columns_to_encode = [
        name
        for name in PROFILE_CATEGORIES
        if input_types.get(f"most_common_{name}") != "text"
    ]
    features = with_category_codes(
        profiles, read_table(spark, data_dir, "category_codes"), columns_to_encode
    )
    return score(model, features).select(CUSTOMER, *CATEGORY_FEATURES, *SCORE_COLUMNS)


def reload_model_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the logistic model on all labelled profiles, save it and score the valid requests.

    Writes the ``model``. Returns probabilities from both the fitted and the reloaded model so
    that the save/load round trip can be verified.
    """
    model_path = (
        f"{resolve_output_dir(spark, 'reload_model_and_score', output_dir)}/model"
    )
    profiles = read_table(spark, data_dir, "training_profiles")
    training_set = TrainingSet.prepare(profiles, MODEL_FEATURES, test_share=0, folds=1)
    fitted_model = training_set.with_encoder(LOGISTIC.unweighted().fit(training_set))
    save_model(spark, fitted_model, model_path)
    validated = requests.validate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    fitted_scores = score(
        fitted_model, validated.filter(F.col("verdict") == requests.VALID)
    ).select(
        "request_id",
        *MODEL_FEATURES,
        F.col("risk_probability").alias("fitted_probability"),
    )
    return score(load_model(spark, model_path), fitted_scores).drop(*MODEL_FEATURES)
