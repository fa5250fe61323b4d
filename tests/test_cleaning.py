"""Boundary tests for each cleaning rule."""

import math

import pytest

from tests.support import make_trip, create_trips_df, collect_sorted
from tripmill.operators.cleaning import (
    ALL_STEPS,
    TrimBounds,
    filter_by_steps,
    count_rows_per_step,
    usable_trips,
    with_drop_reason,
)

BOUNDS = TrimBounds(
    duration_low=50.0, duration_high=50_000.0, distance_low=0.1, distance_high=9.0
)
# Maps each rule to (passing, failing) overrides of the default trip.
BOUNDARY_CASES = {
    "incomplete": ([{"id": ""}], [{"id": None}, {"pickup_latitude": math.nan}]),
    "duration_quantiles": ([{"trip_duration": 50}], [{"trip_duration": 49}]),
    "passengers": (
        [{"passenger_count": 0}, {"passenger_count": 6}],
        [{"passenger_count": 7}],
    ),
    "duration_limits": ([{"trip_duration": 43200}], [{"trip_duration": 43201}]),
    "bad_coordinates": ([{"dropoff_latitude": 90.0}], [{"dropoff_longitude": 180.5}]),
    "distance_quantiles": (
        [{}],
        [{"dropoff_longitude": -73.98, "dropoff_latitude": 40.75}],
    ),
}


@pytest.mark.parametrize("step", ALL_STEPS)
def test_rule_accepts_boundary_values_and_reports_drop_reason(spark, step):
    valid, invalid = BOUNDARY_CASES[step]
    trips_df = create_trips_df(
        spark,
        (make_trip(i, **overrides) for i, overrides in enumerate(valid + invalid)),
    )
    assert (
        collect_sorted(filter_by_steps(trips_df, [step], BOUNDS))
        == collect_sorted(trips_df)[: len(valid)]
    )
    reasons = collect_sorted(with_drop_reason(trips_df, BOUNDS), "row_id", "reason")[
        len(valid) :
    ]
    assert [reason for _, reason in reasons] == [step] * len(invalid)


def test_dropped_row_is_attributed_to_first_failing_rule(spark):
    trips_df = create_trips_df(
        spark, [make_trip(0), make_trip(1, passenger_count=9, trip_duration=55)]
    )
    counts = count_rows_per_step(trips_df, BOUNDS)
    assert (counts["passengers"], counts["duration_limits"]) == ((2, 1), (1, 1))


def test_unset_bounds_filter_out_all_rows(spark):
    assert usable_trips(create_trips_df(spark, [make_trip()]), TrimBounds()).isEmpty()
