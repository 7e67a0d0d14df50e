"""Column names and schemas shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMER = "customer_id"
PAYMENT_TIME = "transaction_start_time"
LABEL = "is_high_risk"
CLASSES = (0, 1)
RFM = ("recency", "frequency", "monetary")
RUN_AND_SPLIT = ("run_id", "data_split")
DEFAULT_SEED = 42

# Categorical payment columns whose mode is included in the customer profile.
PROFILE_CATEGORIES = (
    "currency_code",
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
)

# The twelve input features of the serving model.
AMOUNT_FEATURES = (
    "amount_count",
    "amount_sum",
    "amount_mean",
    "amount_std",
    "amount_min",
    "amount_max",
    "amount_median",
)
CATEGORY_FEATURES = tuple(f"most_common_{name}" for name in PROFILE_CATEGORIES)
MODEL_FEATURES = AMOUNT_FEATURES + CATEGORY_FEATURES


def _build_schema(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


PAYMENT_RECORD = _build_schema(
    transaction_id=StringType(),
    batch_id=StringType(),
    account_id=StringType(),
    subscription_id=StringType(),
    customer_id=StringType(),
    currency_code=StringType(),
    country_code=LongType(),
    provider_id=StringType(),
    product_id=StringType(),
    product_category=StringType(),
    channel_id=StringType(),
    amount=DoubleType(),
    gross_value=DoubleType(),
    transaction_start_time=TimestampNTZType(),
    pricing_strategy=LongType(),
    fraud_result=IntegerType(),
)

PAYMENTS = StructType([*PAYMENT_RECORD, StructField("loaded_at", TimestampNTZType())])

SCORE_REQUESTS = _build_schema(
    request_id=LongType(),
    received_at=TimestampNTZType(),
    payload=StringType(),
)

REQUEST_PAYLOAD = _build_schema(
    **dict.fromkeys(AMOUNT_FEATURES, DoubleType()),
    **dict.fromkeys(CATEGORY_FEATURES, LongType()),
)

MODEL_PREDICTIONS = _build_schema(
    run_id=LongType(),
    case_id=LongType(),
    data_split=StringType(),
    y_true=IntegerType(),
    y_pred=IntegerType(),
    y_proba=DoubleType(),
)
