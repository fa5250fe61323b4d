"""Jobs that clean the stored trips, build the feature table and report every dropped row."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.cleaning import (
    ALL_STEPS,
    CLEAN_STEPS,
    TrimBounds,
    clean_trips,
    fit_trim_bounds,
    count_rows_per_step,
    with_drop_reason,
)
from tripmill.operators.features import feature_columns, feature_table
from tripmill.operators.inspection import measure_quality
from tripmill.plans.common import read_stored_trips
from tripmill.reports import append_report
from tripmill.runtime import run_in_parallel, create_small_dataframe
from tripmill.schema import TRIP_COLUMNS
from tripmill.workspace import Workspace, new_run_id

# Maximum rank error of an approximate trim bound, as a fraction of the row count.
TRIM_RANK_ERROR = 0.0004


def profile_and_clean(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a data quality report for the stored trips and return the complete, valid rows."""
    trips = read_stored_trips(spark, data_dir)

    def clean_and_count() -> tuple[DataFrame, int]:
        clean_df = clean_trips(trips)
        return clean_df, clean_df.count()

    quality, (clean_df, n_clean) = run_in_parallel(
        spark, lambda: measure_quality(trips), clean_and_count
    )
    append_report(Workspace(spark, work_dir), new_run_id(), "store", quality, n_clean)
    return clean_df


def build_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return the feature table.

    Also quarantines trips with invalid coordinates and writes a report of the changes.
    """
    trips = read_stored_trips(spark, data_dir)
    bounds = fit_trim_bounds(trips)
    features_df = feature_table(trips, bounds)
    invalid_coordinates_df = with_drop_reason(trips, bounds).filter(
        "reason = 'bad_coordinates'"
    )
    ledger = Workspace(spark, work_dir).ledger("features")
    with ledger.append_next() as entry:
        run_in_parallel(
            spark,
            lambda: entry.write("features", features_df),
            lambda: entry.write("set_aside", invalid_coordinates_df),
            lambda: entry.write_json("report", _build_feature_report(trips, bounds)),
        )
    return ledger.newest().read("features", features_df.schema)


def _build_feature_report(trips: DataFrame, bounds: TrimBounds) -> dict:
    step_counts = count_rows_per_step(trips, bounds)
    columns = feature_columns()
    return {
        "shape_before": (step_counts[CLEAN_STEPS[-1]][1], len(TRIP_COLUMNS)),
        "shape_after": (step_counts[ALL_STEPS[-1]][1], len(columns)),
        "added_columns": [name for name in columns if name not in TRIP_COLUMNS],
        "removed_columns": [name for name in TRIP_COLUMNS if name not in columns],
        "bounds": asdict(bounds),
    }


def _bounds_by_step(bounds: TrimBounds) -> dict[str, tuple[float | None, float | None]]:
    return {
        "duration_quantiles": (bounds.duration_low, bounds.duration_high),
        "distance_quantiles": (bounds.distance_low, bounds.distance_high),
    }


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input and output row counts for each cleaning step, with the quantile bounds used."""
    trips = read_stored_trips(spark, data_dir)
    bounds = fit_trim_bounds(trips)
    rows = []
    for step_no, (step, counts) in enumerate(
        count_rows_per_step(trips, bounds).items(), 1
    ):
        columns = feature_columns() if step == ALL_STEPS[-1] else TRIP_COLUMNS
        step_bounds = _bounds_by_step(bounds).get(step, (None, None))
        rows.append((step_no, step, *counts, *step_bounds, len(columns)))
    return create_small_dataframe(
        spark,
        rows,
        "step_no int, step_name string, rows_in bigint, rows_out bigint, low_bound double,"
        " high_bound double, columns_out int",
    )


def rejected_trips(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine all rows excluded from training and return their IDs and rejection reasons."""
    trips = read_stored_trips(spark, data_dir)
    rejected_df = with_drop_reason(trips, fit_trim_bounds(trips)).filter(
        "reason IS NOT NULL"
    )
    quarantined_df = Workspace(spark, work_dir).keep("quarantine", rejected_df)
    return quarantined_df.select("row_id", "batch_id", "id", "reason")


def approx_trim(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the feature table using approximate trim bounds, which need fewer scans.

    Returns the bounds and row counts of the duration and distance trimming steps.
    """
    trips = read_stored_trips(spark, data_dir)
    bounds = fit_trim_bounds(trips, rank_error=TRIM_RANK_ERROR)
    step_counts, _ = run_in_parallel(
        spark,
        lambda: count_rows_per_step(trips, bounds),
        lambda: Workspace(spark, work_dir).keep(
            "features", feature_table(trips, bounds)
        ),
    )
    trim_steps = zip(
        ("trip_duration", "log_haversine"), _bounds_by_step(bounds).items(), strict=True
    )
    return create_small_dataframe(
        spark,
        [
            (column, step_counts[step][0], *step_bounds, step_counts[step][1])
            for column, (step, step_bounds) in trim_steps
        ],
        "column_name string, rows_in bigint, low_bound double, high_bound double, rows_out bigint",
    )
