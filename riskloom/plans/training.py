"""Jobs that train, tune and select risk models on the labelled customer profiles."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.numeric import sum_or_zero
from riskloom.learning import families
from riskloom.learning.experiments import (
    fit_run,
    record_runs,
    record_search,
    tune_families,
)
from riskloom.learning.families import Family, Grid
from riskloom.learning.forest import is_surely_small
from riskloom.learning.logistic import LogisticProblem, solve_logistic
from riskloom.learning.scorecard import INTERCEPT
from riskloom.learning.scoring import SCORE_COLUMNS, score
from riskloom.learning.search import Tuner
from riskloom.learning.store import SERVING, STAGING, register_model, save_model
from riskloom.learning.training_set import TrainingSet
from riskloom.operators import splits
from riskloom.operators.columns import global_aggregate
from riskloom.operators.encoding import FeatureEncoder
from riskloom.operators.joins import join_lookup
from riskloom.operators.metrics import CELLS, HEADLINE_METRICS
from riskloom.operators.risk import label_by_quantile
from riskloom.schema import CUSTOMER, DEFAULT_SEED, LABEL, MODEL_FEATURES
from riskloom.sources.tables import (
    load_or_build,
    read_dataset,
    read_table,
    table_path,
    write_csv,
    write_reports,
    write_table,
)
from riskloom.sources.workspace import (
    resolve_output_dir,
    create_local_dataframe,
    materialize,
)

DEFAULT_EXPERIMENT = "customer_risk"

# Model families and their default grids for the main training job. The order breaks ties.
EXPERIMENT_GRIDS = {
    "logistic": families.LOGISTIC.full_grid,
    "forest": families.FOREST.quick_grid,
    "sampled_boosting": families.SAMPLED_BOOSTING.quick_grid,
    "balanced_boosting": families.BALANCED_BOOSTING.quick_grid,
}
# Random search samples ten candidates from each space: the quick grid plus one extra parameter.
RANDOM_SEARCH_SPACES = {
    family.name: {**family.quick_grid, extra_param: family.full_grid[extra_param]}
    for family, extra_param in [
        (families.FOREST, "min_leaf_rows"),
        (families.SAMPLED_BOOSTING, "row_share"),
        (families.BALANCED_BOOSTING, "row_share"),
    ]
}
FULL_GRIDS = {name: family.full_grid for name, family in families.FAMILIES.items()}


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out exactly 20% of the labelled customers, stratified by label.

    Writes a report of each split's row count and class distribution.
    """
    job_dir = resolve_output_dir(spark, "stratified_split", output_dir)
    split_df = splits.assign_stratified_splits(
        _read_training_profiles(spark, data_dir), seed=seed
    )
    write_reports(
        spark, job_dir, splits=splits.summarize_splits(split_df, len(MODEL_FEATURES))
    )
    return split_df.select(CUSTOMER, LABEL, "data_split")


def stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Assign the labelled customers to cross-validation folds, stratified by label."""
    folds_df = splits.assign_stratified_splits(
        _read_training_profiles(spark, data_dir), test_share=0, folds=folds
    )
    return folds_df.select(CUSTOMER, LABEL, "fold")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled customer so that both classes have the same total weight."""
    return splits.with_balanced_weights(
        _read_training_profiles(spark, data_dir).select(CUSTOMER, LABEL)
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced, regularised logistic regression and score all labelled customers."""
    return _fit_and_score(spark, data_dir, families.LOGISTIC)


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced decision tree of depth 10 and score all labelled customers."""
    return _fit_and_score(spark, data_dir, families.TREE)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced random forest of 100 trees and score all labelled customers."""
    return _fit_and_score(spark, data_dir, families.FOREST)


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 boosted trees without subsampling and score all labelled customers."""
    return _fit_and_score(spark, data_dir, families.BOOSTING)


def fit_sampled_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 boosted trees with row and feature subsampling and score all labelled customers."""
    return _fit_and_score(spark, data_dir, families.SAMPLED_BOOSTING)


def fit_balanced_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 class-balanced boosted trees with a leaf limit and score all labelled customers."""
    return _fit_and_score(spark, data_dir, families.BALANCED_BOOSTING)


def grid_search_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate each regularisation strength and penalty, and save the best logistic model."""
    job_dir = resolve_output_dir(spark, "grid_search_logistic", output_dir)
    training_set = TrainingSet.prepare(
        _read_training_profiles(spark, data_dir), MODEL_FEATURES
    )
    search_result = Tuner(families.LOGISTIC, training_set).grid_search(
        families.LOGISTIC.full_grid
    )
    candidates_df = record_search(
        training_set, "logistic", "grid", search_result, job_dir
    )
    return _write_candidates(candidates_df, job_dir, "penalty string, c double").drop(
        "candidate_no"
    )


def random_search_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    draws: int = 10,
) -> DataFrame:
    """Cross-validate randomly sampled decision tree hyperparameters and save the best model."""
    job_dir = resolve_output_dir(spark, "random_search_tree", output_dir)
    training_set = TrainingSet.prepare(
        _read_training_profiles(spark, data_dir), MODEL_FEATURES
    )
    search_result = Tuner(families.TREE, training_set).random_search(
        families.TREE.full_grid, draws
    )
    params_schema = (
        "max_depth int, min_split_rows int, min_leaf_rows int, criterion string"
    )
    candidates_df = record_search(
        training_set, "tree", "random", search_result, job_dir
    )
    stored_df = _write_candidates(candidates_df, job_dir, params_schema)
    return stored_df.withColumnRenamed("candidate_no", "draw_no")


def train_baseline_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    max_fit_rows: int = 0,
) -> DataFrame:
    """Train unweighted, untuned baselines: a logistic regression and a fully grown random forest.

    Writes both ``models``, a serving copy of the forest, and ``run_metrics``. Profiles without a
    label column are first labelled by their total amount. Returns both models' scores.

    The forest is fitted on all training rows and grows by about 27 nodes per row, so a large one is
    stored as a table. Set ``max_fit_rows`` to limit its size; it is recorded with the parameters.
    """
    job_dir = resolve_output_dir(spark, "train_baseline_models", output_dir)
    profiles_df = _read_training_profiles(spark, data_dir)
    if LABEL not in profiles_df.columns:
        labelled_df = load_or_build(
            spark, f"{job_dir}/labelled", partial(label_by_quantile, profiles_df)
        )
        # Drop the column that the label was derived from to prevent target leakage.
        profiles_df = labelled_df.drop("threshold", "amount_sum")
    training_set = TrainingSet.prepare(profiles_df, folds=1, seed=seed)
    forest_params = {
        "max_depth": None,
        "min_split_rows": 2,
        "max_fit_rows": max_fit_rows,
    }
    is_small = is_surely_small(
        families.FOREST.defaults["trees"], sum(training_set.class_sizes())
    )
    forest_family = families.FOREST if is_small else families.BINNED_FOREST
    logistic_run, forest_run = run_concurrently(
        spark,
        lambda: fit_run(training_set, families.LOGISTIC.unweighted()),
        lambda: fit_run(training_set, forest_family.unweighted(), forest_params),
    )
    return record_runs(
        training_set, [logistic_run, forest_run], job_dir, {SERVING: forest_run}
    ).scores.select(
        CUSTOMER,
        LABEL,
        "data_split",
        F.col("probabilities")[0].alias("logistic_probability"),
        F.col("probabilities")[1].alias("forest_probability"),
    )


def train_tuned_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune an unweighted logistic regression and random forest with small grid searches.

    Writes the best ``models``, a serving copy of the forest, and ``run_metrics``.
    Returns the parameters and scores of both tuned models.
    """
    job_dir = resolve_output_dir(spark, "train_tuned_models", output_dir)
    training_set = TrainingSet.prepare(
        _read_training_profiles(spark, data_dir), MODEL_FEATURES, seed=seed
    )
    search_spaces = [
        (f.unweighted(), f.quick_grid) for f in (families.LOGISTIC, families.FOREST)
    ]
    logistic_run, forest_run = tune_families(
        training_set, search_spaces, ["grid"], tolerate_failures=False
    )
    return record_runs(
        training_set, [logistic_run, forest_run], job_dir, {SERVING: forest_run}
    ).scores.select(
        CUSTOMER,
        LABEL,
        "data_split",
        F.lit(logistic_run.params["c"]).alias("logistic_c"),
        F.col("probabilities")[0].alias("logistic_probability"),
        F.lit(forest_run.params["trees"]).alias("forest_trees"),
        F.lit(forest_run.params["max_depth"]).alias("forest_depth"),
        F.col("probabilities")[1].alias("forest_probability"),
    )


def train_select_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    data_path: str | None = None,
    key: str = CUSTOMER,
    target: str = LABEL,
    exclude: Sequence[str] = (),
    experiment: str = DEFAULT_EXPERIMENT,
    grids: Mapping[str, Grid] = EXPERIMENT_GRIDS,
    random_spaces: Mapping[str, Grid] = RANDOM_SEARCH_SPACES,
    searches: Sequence[str] = ("grid", "random"),
    metric: str = "roc_auc",
    stage: str = STAGING,
) -> DataFrame:
    """Run the main training job: tune models by grid and random search and register the best.

    Trains on the numeric columns at ``data_path`` (default: the training profiles). Use ``exclude``
    to drop columns that the target was derived from. ``grids`` maps each model family to its
    parameter grid. Random search samples ten candidates from ``random_spaces``, falling back to the
    family's grid; ``searches`` selects which searches run. ``metric`` is a test metric or
    ``cv_score``. Writes models, metrics and ``comparison.csv`` to the experiment directory. The
    best model is added to the ``registry`` in ``stage`` and saved to ``models/serving``. Returns
    the model comparison.
    """
    job_dir = resolve_output_dir(spark, "train_select_register", output_dir)
    input_df = read_dataset(
        spark, data_path or table_path(data_dir, "training_profiles"), key
    )
    training_set = TrainingSet.prepare(input_df.drop(*exclude), key=key, label=target)
    search_spaces = [
        (families.BINNED_FAMILIES[name], grid) for name, grid in grids.items()
    ]
    runs = tune_families(
        training_set, search_spaces, searches, random_spaces=random_spaces
    )
    experiment_dir = f"{job_dir}/experiments/{experiment}"
    test_metrics_df = record_runs(training_set, runs, experiment_dir).test_metrics
    best_run_no = test_metrics_df.orderBy(F.desc(metric), "run_no").first()["run_no"]
    comparison_df = test_metrics_df.select(
        "model_name",
        "search_type",
        "params",
        "cv_score",
        F.col("row_count").alias("test_rows"),
        *CELLS,
        *HEADLINE_METRICS,
        (F.col("run_no") == best_run_no).alias("is_best"),
    )
    ranked_df = comparison_df.orderBy(F.desc(metric), F.desc("is_best"))
    best_model = training_set.with_encoder(runs[best_run_no].classifier)
    metadata_df = comparison_df.filter("is_best").withColumn(
        "experiment", F.lit(experiment)
    )
    run_concurrently(
        spark,
        lambda: write_csv(ranked_df, f"{experiment_dir}/comparison.csv"),
        lambda: register_model(best_model, f"{job_dir}/registry", metadata_df, stage),
        lambda: save_model(spark, best_model, f"{job_dir}/models/{SERVING}"),
    )
    return ranked_df


def full_catalogue_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grids: Mapping[str, Grid] = FULL_GRIDS,
) -> DataFrame:
    """Run a full grid search for all six model families and save the best model of each.

    This takes thousands of fits and many hours. Each family's best model and ``candidates`` are
    written to its own directory. Rerunning with the same ``output_dir`` skips candidates that were
    already scored. Returns every candidate's cross-validation score.
    """
    job_dir = resolve_output_dir(spark, "full_catalogue_search", output_dir)
    training_set = TrainingSet.prepare(
        _read_training_profiles(spark, data_dir), MODEL_FEATURES
    )

    def run_grid_search(name: str) -> DataFrame:
        tuner = Tuner(
            families.FAMILIES[name], training_set, journal=f"{job_dir}/{name}/journal"
        )
        search_result = tuner.grid_search(grids[name])
        return record_search(
            training_set, name, "grid", search_result, f"{job_dir}/{name}"
        )

    candidate_dfs = (
        load_or_build(
            spark, f"{job_dir}/{name}/candidates", partial(run_grid_search, name)
        )
        for name in grids
    )
    return reduce(DataFrame.union, candidate_dfs)


def payment_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a payment-level logistic regression on customer labels and return its coefficients."""
    payments_df = read_table(spark, data_dir, "payments")
    encoder = FeatureEncoder.fit(payments_df)
    labels_df = read_table(spark, data_dir, "customer_labels")
    features_df = payments_df.select(CUSTOMER, *encoder.input_columns)
    labelled_df = splits.filter_labelled_rows(
        join_lookup(features_df, labels_df, [CUSTOMER])
    )
    # Aggregate duplicates: amounts repeat, so distinct rows grow far more slowly than payments.
    grouped = labelled_df.groupBy(LABEL, *encoder.input_columns)
    counts_df = materialize(grouped.agg(F.count("*").alias("copies")))
    vectors_df = encoder.with_vectors(encoder.encode(counts_df, [LABEL, "copies"]))
    [weights] = solve_logistic(
        vectors_df, LABEL, encoder.feature_count, [LogisticProblem()]
    )
    coefficients_df = create_local_dataframe(
        spark,
        enumerate(weights.tolist(), start=-1),
        "feature_position int, coefficient double",
    )
    return coefficients_df.join(
        encoder.feature_names(), "feature_position", "left"
    ).select(
        F.coalesce("feature_name", F.lit(INTERCEPT)).alias("term"),
        "coefficient",
        global_aggregate(counts_df, sum_or_zero("copies")).alias("training_rows"),
    )


def _read_training_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_profiles")


def _fit_and_score(spark: SparkSession, data_dir: str, family: Family) -> DataFrame:
    training_set = TrainingSet.prepare(
        _read_training_profiles(spark, data_dir), MODEL_FEATURES, folds=1
    )
    scored_df = score(family.fit(training_set), training_set.rows)
    return scored_df.select(CUSTOMER, LABEL, "data_split", *SCORE_COLUMNS)


def _write_candidates(
    candidates_df: DataFrame, job_dir: str, params_schema: str
) -> DataFrame:
    """Write the search candidates and return them with one column per ``params_schema`` field."""
    stored_df = write_table(candidates_df, f"{job_dir}/candidates")
    parsed_df = stored_df.withColumn("params", F.from_json("params", params_schema))
    return parsed_df.select(
        "candidate_no", "params.*", "cv_score", "is_best", "test_roc_auc"
    )
