"""Trip aggregations by time and location. ``features_df`` arguments come from ``feature_rows``."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.clock import calendar_parts
from tripmill.functions.geo import OUTSIDE_GRID
from tripmill.operators.cleaning import distance_km
from tripmill.operators.quantiles import grouped_quantiles

CALENDAR_KEYS = ("hour", "month", "day_of_week")


def _with_calendar(trips: DataFrame) -> DataFrame:
    return trips.filter("pickup_datetime IS NOT NULL").withColumns(
        calendar_parts("pickup_datetime")
    )


def calendar_counts(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``trip_count`` and ``mean_duration`` by pickup hour, month and day of week.

    Supports streaming DataFrames.
    """
    return (
        _with_calendar(trips)
        .groupBy(*by, *CALENDAR_KEYS)
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("trip_duration").alias("mean_duration"),
        )
    )


def hourly_profile(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average the trip counts per month and hour over the days of the week that have trips."""
    return (
        calendar_counts(trips, by)
        .groupBy(*by, "month", "hour")
        .agg(
            F.count("*").cast("int").alias("n_weekdays"),
            F.avg("trip_count").alias("mean_trip_count"),
        )
    )


def weekday_duration(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute trip count and mean duration in seconds by day of week, excluding null durations."""
    return (
        _with_calendar(trips.filter("trip_duration IS NOT NULL"))
        .groupBy(*by, "day_of_week")
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("trip_duration").alias("mean_duration"),
        )
    )


def hourly_airport_summary(features_df: DataFrame) -> DataFrame:
    """Compute trip count, mean log duration and mean log distance by hour and airport flag."""
    return features_df.groupBy("hour", "is_airport").agg(
        F.count("*").alias("trip_count"),
        F.avg("log_trip_duration").alias("mean_log_duration"),
        F.avg("log_haversine").alias("mean_log_haversine"),
    )


def _travel_times(
    features_df: DataFrame, by: list[str], **probabilities: float
) -> DataFrame:
    totals = {"km": distance_km(), "seconds": F.col("trip_duration")}
    quantiles_df = grouped_quantiles(
        features_df, by, "trip_duration", probabilities, totals
    )
    return quantiles_df.withColumnRenamed("n_values", "trip_count")


def airport_traffic(
    features_df: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate trips by airport, direction and rush-hour flag.

    A trip is counted once for each endpoint that is at an airport.
    """
    stack_rows = [
        f"{airport}, '{direction}', {endpoint}_at_airport{airport}"
        for airport in range(1, len(rules.airports) + 1)
        for endpoint, direction in (("start", "from"), ("end", "to"))
    ]
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (airport, direction, applies)"
    airport_trips_df = (
        features_df.filter("is_airport").selectExpr("*", stack_sql).filter("applies")
    )
    keys = ["airport", "direction", "is_jamm"]
    return _travel_times(airport_trips_df, keys, median_duration=0.5).selectExpr(
        *keys,
        "trip_count",
        "km / trip_count AS mean_km",
        "seconds / trip_count AS mean_duration",
        "median_duration",
    )


def cell_flows(features_df: DataFrame) -> DataFrame:
    """Build the origin-destination table of grid cells, with median and p95 duration and speed."""
    keys = ["pickup_cell", "dropoff_cell", "is_jamm"]
    return (
        _travel_times(features_df, keys, median_duration=0.5, p95_duration=0.95)
        .withColumn("speed_kmh", F.expr("try_divide(km, seconds / 3600)"))
        .drop("km", "seconds")
    )


def cell_demand(features_df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Count pickups and dropoffs by grid cell and pickup hour, zero-filling empty combinations."""
    cell_hours_df = features_df.sparkSession.range(
        0, 24 * (math.prod(rules.grid_shape) + 1), numPartitions=1
    )
    zero_counts_df = cell_hours_df.selectExpr(
        f"int(id div 24) + {OUTSIDE_GRID}", "0", "0", "int(id % 24)"
    )
    stack_sql = (
        "stack(2, pickup_cell, 1, 0, dropoff_cell, 0, 1) AS (cell, pickups, dropoffs)"
    )
    return (
        features_df.selectExpr(stack_sql, "hour")
        .union(zero_counts_df)
        .groupBy("cell", "hour")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
        .withColumn("net_inflow", F.expr("dropoffs - pickups"))
    )
