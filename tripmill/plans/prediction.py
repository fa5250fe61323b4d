"""Batch prediction jobs that fit a model with fixed hyperparameters or load a saved one."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.models.base import Model, error_metrics
from tripmill.models.families import FAMILIES, fit_as_usual, load_model
from tripmill.models.neighbours.model import WEIGHTINGS, prediction_sql
from tripmill.models.recipes import BASE_INPUTS, ENGINEERED_INPUTS, InputColumns
from tripmill.models.registry import predict_with_record
from tripmill.models.training_set import TrainingSet
from tripmill.operators.features import recode
from tripmill.plans.common import (
    holdout_features,
    get_latest_linear_version,
    stored_features,
    read_stored_trips,
)
from tripmill.runtime import checkpointed, run_in_parallel
from tripmill.schema import LABEL
from tripmill.workspace import Workspace

# Guaranteed minimum recall of the approximate nearest-neighbour search.
APPROXIMATE_RECALL = 0.9
# Absolute tolerance for comparing predictions.
TOLERANCE = 1e-9


def _save_and_reload(workspace: Workspace, family: str, model: Model) -> Model:
    """Save a model with its preprocessing recipe and reload it from the saved files alone."""
    ledger = workspace.ledger(f"fitted/{family}")
    with ledger.append_next() as entry:
        model.save(entry)
    return load_model(ledger.newest())


@contextmanager
def _fit_with_holdout(
    spark: SparkSession,
    data_dir: str,
    fit: Callable[[TrainingSet], Model],
    inputs: InputColumns = BASE_INPUTS,
) -> Iterator[list]:
    """Fit a model on the stored trips and yield it together with the holdout features.

    The training features stay cached until the context exits.
    """
    with ExitStack() as stack:

        def fit_model() -> Model:
            return fit(
                stack.enter_context(
                    TrainingSet(stored_features(spark, data_dir), inputs)
                )
            )

        yield run_in_parallel(
            spark, fit_model, partial(holdout_features, spark, data_dir)
        )


def _predict_holdout(
    workspace: Workspace, data_dir: str, family: str, inputs: InputColumns
) -> DataFrame:
    def fit_and_save(training_set: TrainingSet) -> Model:
        return _save_and_reload(workspace, family, fit_as_usual(training_set, family))

    with _fit_with_holdout(workspace.spark, data_dir, fit_and_save, inputs) as (
        model,
        holdout_df,
    ):
        return model.predict(holdout_df).select("row_id", LABEL, "prediction")


def fit_tree(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save a regression tree, then return each training trip's leaf and prediction."""
    features_df = stored_features(spark, data_dir)
    with TrainingSet(features_df) as training_set:
        tree = _save_and_reload(
            Workspace(spark, work_dir), "DT", fit_as_usual(training_set, "DT")
        )
    return tree.with_leaves(features_df).select("row_id", LABEL, "leaf", "prediction")


def fit_forest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a random forest on the stored trips, save it and score the holdout set."""
    return _predict_holdout(Workspace(spark, work_dir), data_dir, "RF", BASE_INPUTS)


def fit_linear_engineered(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a linear regression on engineered features, save it and score the holdout set.

    Uses distance, calendar, airport and grid cell features.
    """
    return _predict_holdout(
        Workspace(spark, work_dir), data_dir, "LR", ENGINEERED_INPUTS
    )


def fit_forest_engineered(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a random forest on engineered features, save it and score the holdout set.

    Uses distance, calendar, airport and grid cell features.
    """
    return _predict_holdout(
        Workspace(spark, work_dir), data_dir, "RF", ENGINEERED_INPUTS
    )


def _find_holdout_neighbours(
    spark: SparkSession, data_dir: str, **options
) -> tuple[Model, DataFrame]:
    with _fit_with_holdout(spark, data_dir, partial(fit_as_usual, name="KNN")) as (
        model,
        holdout_df,
    ):
        return model, model.neighbours(holdout_df, **options)


def knn_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout trip from its five nearest stored trips, for both L1 and L2 distance."""
    model, neighbours_df = _find_holdout_neighbours(spark, data_dir, orders=(1, 2))
    return neighbours_df.selectExpr(
        "row_id",
        "p",
        *(
            f"{prediction_sql(model.k, name)} AS prediction_{name}"
            for name in WEIGHTINGS
        ),
        "array_max(neighbours.distance) AS last_distance",
    )


def approx_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours among the stored trips for each holdout trip.

    Most lookups need only one pass.
    """
    model, neighbours_df = _find_holdout_neighbours(
        spark, data_dir, recall=APPROXIMATE_RECALL
    )
    return (
        neighbours_df.withColumn(
            "prediction", F.expr(prediction_sql(model.k, model.weighting))
        )
        .selectExpr(
            "row_id", "prediction", "posexplode(neighbours) AS (place, neighbour)"
        )
        .selectExpr(
            "row_id",
            "place + 1 AS neighbour_no",
            "neighbour.row_id AS neighbour_row_id",
            "neighbour.distance",
            "prediction",
        )
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a model from each of the six families.

    Returns each family's error metrics and the number of predictions changed by reloading.
    """
    workspace = Workspace(spark, work_dir)
    features_df, holdout_df = run_in_parallel(
        spark,
        partial(stored_features, spark, data_dir),
        partial(holdout_features, spark, data_dir),
    )

    def evaluate_roundtrip(family: str) -> DataFrame:
        model = fit_as_usual(training_set, family)
        before_df, after_df = run_in_parallel(
            spark,
            lambda: model.predict(holdout_df).selectExpr(
                "row_id", "prediction AS before"
            ),
            lambda: _save_and_reload(workspace, family, model).predict(holdout_df),
        )
        n_changed = F.expr(
            f"count_if(abs(prediction - before) > {TOLERANCE}) AS n_changed"
        )
        metrics_df = after_df.join(before_df, "row_id").agg(n_changed, *error_metrics())
        return metrics_df.select(
            F.lit(family).alias("family"), "n_scored", "n_changed", "rmse", "mae"
        )

    with TrainingSet(features_df) as training_set:
        holdout_df, _ = run_in_parallel(
            spark,
            lambda: checkpointed(holdout_df.select("row_id", *BASE_INPUTS.columns)),
            lambda: training_set.whole,
        )
        result_dfs = run_in_parallel(
            spark, *(partial(evaluate_roundtrip, family) for family in FAMILIES)
        )
    return reduce(DataFrame.union, result_dfs)


def predict_durations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return predictions for all raw stored trips using the latest saved linear model."""
    version = get_latest_linear_version(spark, data_dir)
    predictions_df = predict_with_record(
        recode(read_stored_trips(spark, data_dir)), version
    ).selectExpr(
        "row_id",
        "version_id",
        "prediction",
        "nullif(expm1(prediction), double('inf')) AS predicted_seconds",
    )
    return Workspace(spark, work_dir).keep("predictions", predictions_df)
