"""Jobs that run the ``train`` command, or its individual steps, on the whole store.

A grid search returns one row per recipe and grid point: the mean and standard deviation of its
five fold scores (negative MAE), its rank within the recipe, and whether it was published.
"""

from collections.abc import Callable, Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.commands import train
from tripmill.errors import RequestRejectedError
from tripmill.models import folds
from tripmill.models.base import ErrorMetrics, Params, error_metrics
from tripmill.models.families import LASSO_GRID, RIDGE_GRID
from tripmill.models.linear import (
    Solver,
    cross_validate_linear,
    fit_linear,
    lasso,
    ridge,
)
from tripmill.models.runs import TrainingRun
from tripmill.models.search import (
    select_best_candidate,
    cross_validate_families,
    choose_random_family,
    get_suitable_families,
)
from tripmill.models.training_set import TrainingSet
from tripmill.operators.cleaning import usable_trips
from tripmill.operators.duplicates import compute_overlap
from tripmill.operators.features import feature_rows
from tripmill.operators.quality import profile_dataset
from tripmill.plans.common import (
    create_seeded_workspace,
    stored_features,
    read_stored_trips,
)
from tripmill.runtime import cached, checkpointed, create_small_dataframe
from tripmill.schema import LABEL, TRIP_COLUMNS
from tripmill.sources.tables import read_table
from tripmill.workspace import Workspace

# This recipe drops the first one-hot categories, so its coefficients are unique and interpretable.
PATH_RECIPE = "option2"

_PENALTY_COLUMNS = "alpha_no int, alpha double"
_FOREST_COLUMNS = "n_trees int, max_depth int"
_FOLD_COLUMNS = (
    "fold int, n_train long, n_scored long, mae double, rmse double, mean_mae double"
)


def _build_search_table(
    spark: SparkSession, run: TrainingRun | None, grid_columns: str
) -> DataFrame:
    schema = StructType.fromDDL(
        f"recipe string, {grid_columns}, n_train bigint, mean_test_score double,"
        " std_test_score double, rank_test_score int, chosen boolean"
    )
    rows = []
    for candidate in run.candidates if run else ():
        record = {
            **candidate.params,
            "recipe": candidate.recipe,
            "alpha_no": candidate.place,
            "base_version_id": run.base_version_id,
            "n_train": run.n_train,
            "mean_test_score": candidate.score,
            "std_test_score": candidate.score_std,
            "rank_test_score": candidate.rank,
            "chosen": candidate is select_best_candidate(run.candidates),
        }
        rows.append([record[name] for name in schema.fieldNames()])
    return create_small_dataframe(spark, rows, schema)


def train_linear(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a least-squares model fit on standardised features and return its coefficients."""
    workspace = create_seeded_workspace(spark, data_dir, work_dir)
    run = train(workspace, "LR")
    rows = [
        (*pair, run.n_train) for pair in workspace.registry.load(run).coefficients()
    ]
    return create_small_dataframe(
        spark, rows, "feature string, coefficient double, n_train bigint"
    )


def train_ridge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grid-search recipes and five ridge penalties, and publish the best model."""
    run = train(create_seeded_workspace(spark, data_dir, work_dir), "Ridge")
    return _build_search_table(spark, run, _PENALTY_COLUMNS)


def train_lasso(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grid-search recipes and 25 lasso penalties, and publish the best model."""
    run = train(create_seeded_workspace(spark, data_dir, work_dir), "Lasso")
    return _build_search_table(spark, run, _PENALTY_COLUMNS)


def train_knn(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grid-search recipes, k, weightings and distance metrics, and publish the best KNN model."""
    run = train(create_seeded_workspace(spark, data_dir, work_dir), "KNN")
    return _build_search_table(spark, run, "k int, weighting string, p int")


def train_tree(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grid-search recipes, depths and node sizes, and publish the best regression tree."""
    run = train(create_seeded_workspace(spark, data_dir, work_dir), "DT")
    return _build_search_table(spark, run, "max_depth int, min_split int, min_leaf int")


def train_forest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grid-search recipes, tree counts and depths, and publish the best random forest."""
    run = train(create_seeded_workspace(spark, data_dir, work_dir), "RF")
    return _build_search_table(spark, run, _FOREST_COLUMNS)


def retrain_forest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Warm start: search the latest saved forest's size and two larger ones, and publish the best.

    The result is empty if there is no saved forest. A second run on the same ``work_dir``
    starts from the forest published by the first.
    """
    saved_models = read_table(spark, data_dir, "saved_models")
    workspace = Workspace(
        spark,
        work_dir,
        history=read_stored_trips(spark, data_dir),
        earlier_models=saved_models,
    )
    run = (
        train(workspace, "RF", warm_start=True)
        if workspace.registry.newest_forest()
        else None
    )
    return _build_search_table(spark, run, f"{_FOREST_COLUMNS}, base_version_id bigint")


def train_auto(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a model from a random suitable family and compare it with a mean-label baseline."""
    workspace = create_seeded_workspace(spark, data_dir, work_dir)
    run = train(workspace)
    predictions = workspace.registry.load(run).predict(
        feature_rows(workspace.store.trips(), run.bounds)
    )
    row_counts = {"n_rows": run.n_rows, "n_clean": run.n_clean, "n_train": run.n_train}
    return predictions.agg(
        F.stddev_pop(LABEL).alias("baseline_rmse"), *error_metrics()
    ).select(
        F.lit(",".join(run.drawn_from)).alias("candidates"),
        F.lit(run.family).alias("family"),
        *(
            F.lit(count).cast("bigint").alias(name)
            for name, count in row_counts.items()
        ),
        "baseline_rmse",
        F.col("rmse").alias("train_rmse"),
    )


def select_model_family(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, n_folds: int = 3
) -> DataFrame:
    """Cross-validate all six families on the same folds and publish the one with the lowest error.

    Returns one row per family and fold, or no rows if there are fewer usable trips than folds.
    """
    schema = f"family string, {_FOLD_COLUMNS}, chosen boolean"
    try:
        run = train(
            create_seeded_workspace(spark, data_dir, work_dir),
            select=True,
            n_folds=n_folds,
        )
    except RequestRejectedError as error:
        if error.reason != "empty_range":
            raise
        return create_small_dataframe(spark, [], schema)
    rows = [
        (family, *fold_row, family == run.family)
        for family, errors in run.compared.items()
        for fold_row in _build_fold_rows(errors, run.n_train)
    ]
    return create_small_dataframe(spark, rows, schema)


def model_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model families suited to the raw store, flagging the one the default seed picks."""
    families = get_suitable_families(
        profile_dataset(read_stored_trips(spark, data_dir), TRIP_COLUMNS)
    )
    rows = [(family, family == choose_random_family(families)) for family in families]
    return create_small_dataframe(spark, rows, "family string, chosen boolean")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable trip a position and a cross-validation fold, in ingestion order."""
    usable_df = usable_trips(read_stored_trips(spark, data_dir))
    return folds.assign_folds(checkpointed(usable_df.select("row_id")))


def fold_duplicate_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each fold duplicated in its training folds; leakage inflates scores."""
    usable_df = usable_trips(read_stored_trips(spark, data_dir))
    with cached(usable_df.select("row_id")) as row_ids:
        trips_with_fold = usable_df.withColumn(
            "fold", F.expr(f"1 + {folds.fold_index_sql(row_ids)}")
        )
    return compute_overlap(trips_with_fold, TRIP_COLUMNS, "fold").selectExpr(
        "fold",
        "n_rows",
        "n_rows - n_own AS n_shared",
        "(n_rows - n_own) / n_rows AS shared_rate",
    )


def _build_fold_rows(errors: Sequence[ErrorMetrics], n_rows: int) -> list[tuple]:
    mean_mae = fmean(metrics.mae for metrics in errors) if errors else None
    return [
        (
            fold,
            n_rows - metrics.n_scored,
            metrics.n_scored,
            metrics.mae,
            metrics.rmse,
            mean_mae,
        )
        for fold, metrics in enumerate(errors, 1)
    ]


def _build_fold_table(
    spark: SparkSession,
    data_dir: str,
    validate: Callable[[TrainingSet], list[ErrorMetrics]],
) -> DataFrame:
    with TrainingSet(stored_features(spark, data_dir)) as training_set:
        errors = validate(training_set) if training_set.size >= folds.FOLDS else []
    mean_rmse = sum(metrics.rmse for metrics in errors) / folds.FOLDS
    rows = [
        (*fold_row, mean_rmse)
        for fold_row in _build_fold_rows(errors, training_set.size)
    ]
    return create_small_dataframe(spark, rows, f"{_FOLD_COLUMNS}, mean_rmse double")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares model's error metrics on each of five folds, and their means."""
    return _build_fold_table(spark, data_dir, cross_validate_linear)


def cross_validate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a regression tree on the linear model's five folds, for comparison."""

    def validate(training_set: TrainingSet) -> list[ErrorMetrics]:
        return cross_validate_families(training_set, ["DT"])["DT"]

    return _build_fold_table(spark, data_dir, validate)


def _compute_regularization_path(
    spark: SparkSession, data_dir: str, solver: Solver, grid: Sequence[Params]
) -> DataFrame:
    with TrainingSet(stored_features(spark, data_dir)) as training_set:
        grid_points = grid if training_set.size else []
        models = [
            fit_linear(solver, training_set, PATH_RECIPE, **params)
            for params in grid_points
        ]
    rows = [
        (grid_index, feature, grid[grid_index]["alpha"], coefficient)
        for grid_index, model in enumerate(models)
        for feature, coefficient in model.coefficients()
    ]
    return create_small_dataframe(
        spark, rows, "alpha_no int, feature string, alpha double, coefficient double"
    )


def ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge regularization path: the coefficients at each penalty."""
    return _compute_regularization_path(spark, data_dir, ridge, RIDGE_GRID)


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso regularization path, showing the features selected at each penalty."""
    return _compute_regularization_path(spark, data_dir, lasso, LASSO_GRID)
