"""Encode payments as imputed, standardized numeric features followed by one-hot categories."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.numeric import as_number, number_literal
from riskloom.functions.temporal import calendar_columns
from riskloom.operators.cleaning import Scale, fit_scales
from riskloom.operators.columns import numbers
from riskloom.operators.frequencies import mode_from_counts, count_values
from riskloom.operators.joins import recode
from riskloom.operators.ordering import rank_all
from riskloom.operators.quantiles import compute_exact_quantiles
from riskloom.schema import PAYMENT_TIME
from riskloom.sources.tables import write_table
from riskloom.sources.workspace import create_local_dataframe, settle

PAYMENT_NUMBERS = ("amount", "gross_value", "pricing_strategy", "country_code")

# Maps each categorical column to the output column that holds its feature vector index.
PAYMENT_SLOTS = {
    "provider_id": "provider_slot",
    "product_category": "category_slot",
    "channel_id": "channel_slot",
}

_CALENDAR_PREFIX = f"{PAYMENT_TIME}_"
_CALENDAR_PARTS = {
    "hour": "hour",
    "day": "day",
    "month": "month",
    "year": "year",
    "weekday": "day_of_week",
}

_NUMBER_RULES = "place int, column string, median double, mean double, deviation double"
_CATEGORY_RULES = (
    "place int, column string, slot string, mode string, start int, size int"
)


@dataclass(frozen=True)
class NumericRule:
    """Median imputation and standardization parameters for a numeric column."""

    column: str
    median: float | None
    mean: float | None
    deviation: float

    def z_score(self) -> Column:
        """Return the imputed and standardized value."""
        return Scale(self.mean, self.deviation).apply(
            _impute_median(self.column, self.median)
        )


@dataclass(frozen=True)
class CategoryRule:
    """Mode imputation and one-hot encoding parameters for a categorical column.

    The column occupies ``size`` vector indices, beginning at ``start``.
    """

    column: str
    slot: str
    mode: str | None = None
    start: int = 0
    size: int = 0


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted encoder that can be applied to the training data or to new data.

    The vocabulary stays a DataFrame (``source_column``, ``category``, ``code``), so cardinality is
    not limited by the memory of one machine. ``code`` is the feature vector index.
    """

    numbers: Sequence[NumericRule]
    categories: Sequence[CategoryRule]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str] = PAYMENT_NUMBERS,
        slots: Mapping[str, str] = PAYMENT_SLOTS,
        include_calendar: bool = False,
    ) -> Self:
        """Fit medians, scaling parameters, modes and the category vocabulary.

        With ``include_calendar``, the ``calendar_numbers`` features follow the numeric columns.
        """
        if include_calendar:
            calendar = calendar_numbers(df, _CALENDAR_PREFIX)
            df, numeric_cols = df.withColumns(calendar), [*numeric_cols, *calendar]
        numeric_rules, (category_rules, vocabulary) = run_concurrently(
            df.sparkSession,
            lambda: fit_numeric_rules(df, numeric_cols),
            lambda: _fit_category_rules(df, slots, first_position=len(numeric_cols)),
        )
        return cls(numeric_rules, category_rules, vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by ``save``."""

        def read_rules(name: str, schema: str, rule: type) -> list:
            rules_df = spark.read.schema(schema).parquet(f"{path}/{name}")
            return [rule(*fields) for _, *fields in sorted(rules_df.collect())]

        return cls(
            read_rules("numbers", _NUMBER_RULES, NumericRule),
            read_rules("categories", _CATEGORY_RULES, CategoryRule),
            spark.read.parquet(f"{path}/vocabulary"),
        )

    def save(self, path: str) -> None:
        """Save the encoder as three Parquet tables, overwriting any existing encoder."""
        spark = self.vocabulary.sparkSession

        def write_rules(name: str, schema: str, rules: Sequence) -> None:
            records = [(index, *astuple(rule)) for index, rule in enumerate(rules)]
            write_table(
                create_local_dataframe(spark, records, schema), f"{path}/{name}"
            )

        run_concurrently(
            spark,
            lambda: write_rules("numbers", _NUMBER_RULES, self.numbers),
            lambda: write_rules("categories", _CATEGORY_RULES, self.categories),
            lambda: write_table(self.vocabulary, f"{path}/vocabulary"),
        )

    @property
    def input_columns(self) -> list[str]:
        """The input columns required for encoding."""
        names = (rule.column for rule in (*self.numbers, *self.categories))
        sources = (
            PAYMENT_TIME if name.startswith(_CALENDAR_PREFIX) else name
            for name in names
        )
        return list(dict.fromkeys(sources))

    @property
    def feature_count(self) -> int:
        """The length of the feature vector."""
        return len(self.numbers) + sum(rule.size for rule in self.categories)

    def feature_names(self) -> DataFrame:
        """Return the feature names, one row per vector index."""
        return feature_names([rule.column for rule in self.numbers], self.vocabulary)

    def encode(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, numeric ``_z`` columns, categorical slots and ``feature_count``.

        A slot column holds the vector index of the row's category, or null for an unseen category.
        """
        df = df.withColumns(calendar_numbers(df, _CALENDAR_PREFIX))
        z_scores = [rule.z_score().alias(f"{rule.column}_z") for rule in self.numbers]
        imputed = [
            F.coalesce(rule.column, F.lit(rule.mode)).alias(rule.slot)
            for rule in self.categories
        ]
        source_cols = {rule.slot: rule.column for rule in self.categories}
        encoded = recode(
            df.select(*keep_cols, *z_scores, *imputed), self.vocabulary, source_cols
        )
        return encoded.withColumn("feature_count", F.lit(self.feature_count))

    def with_vectors(self, encoded: DataFrame) -> DataFrame:
        """Add the ``features`` vector to ``encode`` output, in sparse format if that is smaller."""
        rules = [rule for rule in self.categories if rule.size]
        index_cols = [f"_{rule.slot}_index" for rule in rules]
        one_hot_cols = [f"_{rule.slot}_vector" for rule in rules]
        df = encoded.select("*", *map(_category_index, rules, index_cols))
        if rules:
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        input_cols = [*(f"{rule.column}_z" for rule in self.numbers), *one_hot_cols]
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(df)
        return assembled.select(*encoded.columns, "features")


def calendar_numbers(df: DataFrame, prefix: str = "") -> dict[str, Column]:
    """Extract hour, day, month, year and weekday (Monday=0) from the payment time, if present."""
    if PAYMENT_TIME not in df.columns:
        return {}
    parts = calendar_columns(PAYMENT_TIME, "at")
    return {
        f"{prefix}{name}": parts[f"at_{part}"] for name, part in _CALENDAR_PARTS.items()
    }


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str], first_position: int
) -> DataFrame:
    """Return value counts with a sequential ``code``, assigned by column order, then category."""
    column_order = F.array_position(F.lit(list(columns)), F.col("column_name"))
    ranked = rank_all(count_values(df, columns), [column_order, "category"], "code")
    code = (F.col("code") - 1 + first_position).cast("int")
    return ranked.withColumn("code", code).withColumnRenamed(
        "column_name", "source_column"
    )


def feature_names(numeric_cols: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """Return feature names by vector index: numeric columns, then ``<column>_<category>``."""
    numeric_features = create_local_dataframe(
        vocabulary.sparkSession,
        [(position, name, name) for position, name in enumerate(numeric_cols)],
        "feature_position int, feature_name string, source_column string",
    )
    name = F.concat_ws("_", "source_column", "category")
    return numeric_features.union(vocabulary.select("code", name, "source_column"))


def _category_index(rule: CategoryRule, name: str) -> Column:
    """Return the category index; unseen values get an extra index that ``OneHotEncoder`` drops.

    The metadata declares the number of indices, so fitting the encoder does not scan the data.
    """
    index = F.coalesce(F.col(rule.slot) - rule.start, F.lit(rule.size))
    return index.alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": rule.size + 1}}
    )


def _impute_median(column: str, median: float | None) -> Column:
    return F.coalesce(as_number(column), number_literal(median))


def fit_numeric_rules(df: DataFrame, columns: Sequence[str]) -> list[NumericRule]:
    """Compute each column's median, then its mean and standard deviation after imputation."""
    quantiles = compute_exact_quantiles(df, numbers(columns), [0.5])
    medians = {name: median for name, [median] in quantiles.items()}
    scales = fit_scales(
        df, {name: _impute_median(name, medians[name]) for name in columns}
    )
    return [
        NumericRule(name, medians[name], *astuple(scales[name])) for name in columns
    ]


def _fit_category_rules(
    df: DataFrame, slots: Mapping[str, str], first_position: int
) -> tuple[list[CategoryRule], DataFrame]:
    vocabulary = settle(fit_vocabulary(df, list(slots), first_position))
    stats = vocabulary.groupBy("source_column").agg(
        mode_from_counts(), F.min("code"), F.count("*")
    )
    params = {column: values for column, *values in stats.collect()}
    rules = [
        CategoryRule(column, slot, *params.get(column, ()))
        for column, slot in slots.items()
    ]
    return rules, vocabulary
