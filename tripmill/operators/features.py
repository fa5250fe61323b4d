"""Trip feature engineering: label, distance, calendar, rush hour, airport and grid cell."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.clock import calendar_parts, is_in_hour_ranges
from tripmill.functions.geo import grid_cell, point, within_km
from tripmill.functions.values import any_of
from tripmill.operators.cleaning import TrimBounds, usable_trips
from tripmill.schema import LABEL, TRIP_COLUMNS


@cache
def _build_feature_expressions(rules: TripRules) -> dict[str, Column]:
    endpoints = {"start": point("pickup"), "end": point("dropoff")}
    is_rush_hour = is_in_hour_ranges("pickup_datetime", rules.rush_hours)
    airport_flags = {
        f"{endpoint}_at_airport{airport_no}": within_km(
            location, airport, rules.airport_radius_km
        )
        for airport_no, airport in enumerate(rules.airports, 1)
        for endpoint, location in endpoints.items()
    }
    grid_args = (rules.grid_center, rules.grid_degrees, rules.grid_shape)
    return {
        LABEL: F.log1p("trip_duration"),
        **calendar_parts("pickup_datetime"),
        "is_jamm": is_rush_hour,
        "is_free": ~is_rush_hour,
        **airport_flags,
        "is_airport": any_of(airport_flags.values()),
        "pickup_cell": grid_cell(endpoints["start"], *grid_args),
        "dropoff_cell": grid_cell(endpoints["end"], *grid_args),
    }


def feature_columns(rules: TripRules = DEFAULT_RULES) -> list[str]:
    """Return the feature table's column names. The label replaces ``trip_duration``."""
    base_columns = [name for name in TRIP_COLUMNS if name != "trip_duration"]
    return [*base_columns, "log_haversine", *_build_feature_expressions(rules)]


def recode(trips: DataFrame) -> DataFrame:
    """Make ``vendor_id`` 0-based, and encode ``store_and_fwd_flag`` as 0 for exactly 'N', else 1.

    Models expect this encoding. Feature rows are already encoded, so only apply it to raw trips.
    """
    return trips.withColumns(
        {
            "vendor_id": F.expr("try_subtract(vendor_id, 1)"),
            "store_and_fwd_flag": F.expr("if(store_and_fwd_flag = 'N', 0, 1)"),
        }
    )


def add_features(clean_trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Add feature columns to cleaned trips, preserving other columns such as ``batch_id``."""
    return recode(clean_trips).withColumns(_build_feature_expressions(rules))


def feature_rows(
    trips: DataFrame, bounds: TrimBounds | None = None, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Clean raw trips and add features. ``bounds`` defaults to the input's own quantiles."""
    return add_features(usable_trips(trips, bounds, rules), rules)


def feature_table(
    trips: DataFrame, bounds: TrimBounds | None = None, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Select ``row_id`` and the ``feature_columns`` from ``feature_rows``."""
    return feature_rows(trips, bounds, rules).select("row_id", *feature_columns(rules))
