"""Streaming feature generation, predictions and error metrics for incoming trips.

Parameters fitted on the trip store are persisted in the stream's workspace, so a restart reuses
the same bounds and model even if the store has grown since.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.commands import train
from tripmill.models.base import error_metrics
from tripmill.models.registry import predict_with_record
from tripmill.operators.cleaning import TrimBounds, fit_trim_bounds
from tripmill.operators.features import feature_rows, feature_table, recode
from tripmill.plans.common import get_latest_linear_version, create_seeded_workspace
from tripmill.streaming.io import append_stream, read_table_stream, upsert_stream
from tripmill.workspace import Workspace

_RUN_ID = "stream"


def get_pinned_bounds(workspace: Workspace) -> TrimBounds:
    """Return the persisted trim bounds, fitting them on the trip store on first use."""
    ledger = workspace.ledger("bounds")
    if _RUN_ID not in ledger:
        with ledger.append(_RUN_ID) as entry:
            entry.write_json(
                "bounds",
                asdict(fit_trim_bounds(workspace.store.trips(), workspace.rules)),
            )
    return TrimBounds(**ledger[_RUN_ID].read_json("bounds"))


def stream_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean incoming holdout trips using the pinned bounds and append their features to a table."""
    workspace = create_seeded_workspace(spark, data_dir, work_dir)
    trips = read_table_stream(spark, data_dir, "holdout_trips")
    return append_stream(
        feature_table(trips, get_pinned_bounds(workspace)),
        workspace.folder / "live_features",
    )


def stream_predict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register a linear model trained on the store and append a prediction per incoming trip."""
    workspace = create_seeded_workspace(spark, data_dir, work_dir)
    model = workspace.registry.load(train(workspace, "LR", run_id=_RUN_ID))
    predictions_df = model.predict(
        recode(read_table_stream(spark, data_dir, "holdout_trips"))
    )
    return append_stream(
        predictions_df.select("row_id", "id", "prediction"),
        workspace.folder / "live_predictions",
    )


def stream_daily_error(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the latest saved linear model's error metrics per pickup date as labelled trips arrive.

    Each model version has its own table, so a new version is evaluated from the start of the
    stream.
    """
    workspace = create_seeded_workspace(spark, data_dir, work_dir)
    version = get_latest_linear_version(spark, data_dir)
    features_df = feature_rows(
        read_table_stream(spark, data_dir, "holdout_trips"),
        get_pinned_bounds(workspace),
    )
    metrics_df = (
        predict_with_record(features_df, version)
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "version_id")
        .agg(*error_metrics())
    )
    folder = (
        workspace.folder / "daily_errors" / f"version-{version and version.version_id}"
    )
    return upsert_stream(metrics_df, folder, ["pickup_date"])
