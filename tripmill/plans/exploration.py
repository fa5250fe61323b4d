"""Jobs that compute the data for charts and maps.

Where present, the ``stage`` column distinguishes results for ``raw`` and ``clean`` stored trips.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators import charts, traffic
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.drift import compute_batch_drift
from tripmill.plans.common import holdout_trips, stored_features, read_stored_trips
from tripmill.plans.loading import scan_ranges
from tripmill.reports import append_charts, tag_dataset
from tripmill.runtime import run_in_parallel
from tripmill.schema import COORDINATES, LABEL
from tripmill.workspace import Workspace, new_run_id


def _compute_chart_by_stage(
    spark: SparkSession, data_dir: str, chart: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    trips_df = read_stored_trips(spark, data_dir)
    raw_df, clean_df = run_in_parallel(
        spark, lambda: chart(trips_df), lambda: chart(clean_trips(trips_df))
    )
    return raw_df.select(F.lit("raw").alias("stage"), "*").union(
        clean_df.select(F.lit("clean"), "*")
    )


def trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup hour, month and day of week."""
    return _compute_chart_by_stage(spark, data_dir, traffic.calendar_counts).drop(
        "mean_duration"
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly demand profile for each month."""
    return _compute_chart_by_stage(spark, data_dir, traffic.hourly_profile)


def weekday_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trip duration in seconds by day of week."""
    return _compute_chart_by_stage(spark, data_dir, traffic.weekday_duration)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of duration and log distance."""
    return _compute_chart_by_stage(spark, data_dir, charts.trip_histograms)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Gaussian KDEs of duration and log distance, scaled to their histograms."""
    return _compute_chart_by_stage(spark, data_dir, charts.trip_densities)


def approx_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KDEs of cleaned trips from binned values, accurately enough for plotting."""
    return charts.trip_densities(
        clean_trips(read_stored_trips(spark, data_dir)), approximate=True
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for passenger count by vendor and duration by passenger count."""
    return _compute_chart_by_stage(spark, data_dir, charts.trip_boxes)


def chart_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return all chart data for each requested range and labelled file."""
    train_df = tag_dataset(scan_ranges(spark, data_dir), "train", F.col("request_id"))
    test_df = tag_dataset(holdout_trips(spark, data_dir), "test", F.col("file_path"))
    charts_df = append_charts(
        Workspace(spark, work_dir), new_run_id(), train_df.union(test_df)
    )
    return charts_df.drop("report_id", "reported_at")


def hourly_airport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize count, duration and distance of valid trips by pickup hour and airport flag."""
    return traffic.hourly_airport_summary(stored_features(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip count, distance and duration by airport, direction and rush-hour flag."""
    return traffic.airport_traffic(stored_features(spark, data_dir))


def grid_cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickups, dropoffs and net inflow by grid cell and hour."""
    return traffic.cell_demand(stored_features(spark, data_dir))


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips between grid cells by rush-hour flag, with median and p95 duration."""
    return traffic.cell_flows(stored_features(spark, data_dir))


def batch_stats_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift per batch to help decide when to retrain.

    Compares each batch's label, distance and coordinates with those of all earlier batches.
    """
    return compute_batch_drift(
        stored_features(spark, data_dir), (LABEL, "log_haversine", *COORDINATES)
    )
