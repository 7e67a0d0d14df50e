"""End-to-end pipelines from raw payments to risk scores.

Every stage is persisted to the output directory. Rerunning a job on the same directory reuses
completed stages. A stage that was interrupted or whose options changed is recomputed, along with
all downstream stages. Use a new directory when the input data changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.learning.experiments import record_runs, tune_families
from riskloom.learning.families import FOREST, LOGISTIC
from riskloom.learning.proxy_labels import LABELLERS
from riskloom.learning.scoring import SCORE_COLUMNS, score_requests, score
from riskloom.learning.store import SERVING, load_model, save_model
from riskloom.learning.training_set import TrainingSet
from riskloom.operators.cleaning import Imputation
from riskloom.operators.customers import (
    customer_features,
    customer_profile,
    with_category_codes,
)
from riskloom.operators.splits import filter_labelled_rows, assign_stratified_splits
from riskloom.schema import (
    AMOUNT_FEATURES,
    CATEGORY_FEATURES,
    CUSTOMER,
    DEFAULT_SEED,
    LABEL,
    MODEL_FEATURES,
    PROFILE_CATEGORIES,
)
from riskloom.sources.stages import StageCache
from riskloom.sources.tables import read_table, write_reports
from riskloom.sources.workspace import resolve_output_dir


def train_and_score_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a model on the manually assigned labels and score every customer with payments.

    Stages: ``profiles``, ``labelled``, ``model`` (a random forest with its encoder) and ``scores``.
    """
    stages = StageCache(
        spark, resolve_output_dir(spark, "train_and_score_customers", output_dir)
    )

    def build_profiles() -> DataFrame:
        payments = read_table(spark, data_dir, "payments")
        return customer_profile(payments).select(CUSTOMER, *MODEL_FEATURES)

    def label_and_split() -> DataFrame:
        joined_df = profiles.join(
            read_table(spark, data_dir, "customer_labels"), CUSTOMER, "left"
        )
        unlabelled_df = joined_df.filter(F.col(LABEL).isNull()).withColumn(
            "data_split", F.lit("unlabelled")
        )
        return assign_stratified_splits(joined_df, seed=seed).unionByName(
            unlabelled_df, allowMissingColumns=True
        )

    def train_model(path: str) -> None:
        training_set = TrainingSet.prepare(
            filter_labelled_rows(split_df),
            AMOUNT_FEATURES,
            CATEGORY_FEATURES,
            folds=1,
            seed=seed,
            is_split=True,
        )
        save_model(spark, training_set.with_encoder(FOREST.fit(training_set)), path)

    def score_customers() -> DataFrame:
        return score(model, split_df).select(
            CUSTOMER, LABEL, "data_split", *SCORE_COLUMNS
        )

    profiles = stages.table("profiles", build_profiles)
    split_df = stages.table("labelled", label_and_split, ["profiles"], seed=seed)
    model = load_model(spark, stages.run("model", train_model, ["labelled"], seed=seed))
    return stages.table("scores", score_customers, ["labelled", "model"])


def proxy_label_to_served_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    labeller: str = "zscore",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Derive proxy labels from unlabelled data, select a model and score the requests.

    Stages: ``clean_payments``, ``profiles``, ``features``, ``labels``, ``models/serving`` and
    ``replies``. The model is selected by cross-validation score, so the recorded test metrics stay
    unbiased. Returns one response per request, with a score or a rejection reason.
    """
    run_dir = resolve_output_dir(spark, "proxy_label_to_served_model", output_dir)
    stages = StageCache(spark, run_dir)

    def clean_payments() -> DataFrame:
        # Do not impute IDs or timestamps, as that would distort customer frequency and recency.
        raw_df = read_table(spark, data_dir, "payments")
        return Imputation.learn(raw_df.select("amount", *PROFILE_CATEGORIES)).apply(
            raw_df
        )

    def build_profiles() -> DataFrame:
        category_codes = read_table(spark, data_dir, "category_codes")
        encoded_df = with_category_codes(customer_profile(payments), category_codes)
        return encoded_df.select(CUSTOMER, *MODEL_FEATURES)

    def build_proxy_labels() -> DataFrame:
        result = LABELLERS[labeller](features, seed)
        write_reports(spark, run_dir, labels=result.summary())
        return result.customers.select(CUSTOMER, LABEL)

    def tune_and_select_model(path: str) -> None:
        training_set = TrainingSet.prepare(
            profiles.join(labels, CUSTOMER), MODEL_FEATURES, seed=seed
        )
        search_spaces = [(family, family.quick_grid) for family in (LOGISTIC, FOREST)]
        runs = tune_families(training_set, search_spaces, ["grid"])
        record_runs(training_set, runs, run_dir)
        best_run = max(
            (run for run in runs if run.classifier), key=lambda run: run.cv_score
        )
        save_model(spark, training_set.with_encoder(best_run.classifier), path)

    def build_responses() -> DataFrame:
        return score_requests(
            model, read_table(spark, data_dir, "score_requests")
        ).drop("payload")

    payments = stages.table("clean_payments", clean_payments)
    profiles, features = run_concurrently(
        spark,
        lambda: stages.table("profiles", build_profiles, ["clean_payments"]),
        lambda: stages.table(
            "features", lambda: customer_features(payments), ["clean_payments"]
        ),
    )
    labels = stages.table(
        "labels", build_proxy_labels, ["features"], labeller=labeller, seed=seed
    )
    serving_stage = f"models/{SERVING}"
    model = load_model(
        spark,
        stages.run(
            serving_stage, tune_and_select_model, ["profiles", "labels"], seed=seed
        ),
    )
    return stages.table("replies", build_responses, [serving_stage])
