"""Batch and streaming scoring of customers or requests with a fitted model."""

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.numeric import indicator
from riskloom.learning.model_inputs import ModelInputValidator
from riskloom.operators.requests import VALID, rejection_reason, validate_requests
from riskloom.schema import LABEL

THRESHOLD = 0.5
SCORE_COLUMNS = ("risk_probability", "risk_label")


def score(model: Transformer, df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``risk_probability``, the model's probability of class 1, and ``risk_label``."""
    scored_df = model.transform(df)
    probability = F.col("probability")
    if isinstance(scored_df.schema["probability"].dataType, VectorUDT):
        probability = vector_to_array(probability)[1]
    scored_df = scored_df.select(*df.columns, probability.alias("risk_probability"))
    return with_risk_label(scored_df, threshold)


def with_risk_label(scored_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``risk_label``, which is 1 where the probability is strictly above the threshold."""
    return scored_df.withColumn(
        "risk_label", indicator(F.col("risk_probability") > threshold)
    )


def as_predictions(
    scored_df: DataFrame, *extra_cols: Column | str, label: str = LABEL
) -> DataFrame:
    """Select the label and score columns under the names that the metrics expect."""
    return scored_df.select(
        *extra_cols,
        F.col(label).cast("int").alias("y_true"),
        F.col("risk_label").alias("y_pred"),
        F.col("risk_probability").alias("y_proba"),
    )


def score_requests(
    model: Transformer, requests_df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Return one response per request: ``accepted`` with scores, or rejected with a ``reason``.

    Requests must contain the fields of ``schema``, which defaults to the model's input schema.
    """
    validated_df = validate_requests(
        requests_df, schema or ModelInputValidator.of(model).request_schema()
    )
    is_accepted = F.col("verdict") == VALID
    return score(model, validated_df).select(
        *requests_df.columns,
        is_accepted.alias("accepted"),
        *(F.when(is_accepted, F.col(name)).alias(name) for name in SCORE_COLUMNS),
        rejection_reason().alias("reason"),
    )
