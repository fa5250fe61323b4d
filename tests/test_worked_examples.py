"""Tests against hand-calculated results on synthetic trips."""

import math

import pytest
from pytest import approx

from tests.support import add_parquet_file, make_random_trips, make_trip, collect_sorted
from tripmill.plans import (
    exploration,
    preparation,
    preprocessing,
    profiling,
    versioning,
)


@pytest.fixture(scope="module")
def five_durations(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("five")
    durations = enumerate([100, 200, 300, 400, 1100])
    add_parquet_file(
        data_dir,
        "trips",
        (make_trip(i, trip_duration=duration) for i, duration in durations),
    )
    return data_dir


def test_box_plot_statistics(spark, five_durations):
    stats_df = exploration.box_stats(spark, five_durations).filter(
        "chart = 'duration_by_passengers'"
    )
    columns = (
        "stage",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )
    # The raw IQR fences are -100 and 700. Cleaning trims the shortest and the longest trip.
    expected = [
        ("clean", 250, 300, 350, 200, 400, 0),
        ("raw", 200, 300, 400, 100, 400, 1),
    ]
    assert collect_sorted(stats_df, *columns) == expected


def test_histogram_bins(spark, five_durations):
    bins_df = exploration.histograms(spark, five_durations).filter(
        "stage = 'raw' AND n_values > 0"
    )
    duration_bins_df = bins_df.filter("column_name = 'trip_duration'")
    expected = [(1, 100, 1), (6, 200, 1), (11, 300, 1), (16, 400, 1), (50, 1080, 1)]
    assert collect_sorted(duration_bins_df, "bin_no", "bin_low", "n_values") == expected


def test_batch_overlap(spark, tmp_path):
    rows = enumerate(zip([0, 0, 0, 4, 4, 4, 4], "aabaacc"))
    add_parquet_file(
        tmp_path,
        "trips",
        (
            make_trip(i, batch_id=batch_id, id=trip_id)
            for i, (batch_id, trip_id) in rows
        ),
    )
    overlap_df = profiling.batch_overlap(spark, tmp_path)
    assert collect_sorted(overlap_df) == [(0, 3, 0, 2, 1, 0), (4, 4, 2, 1, 1, 0.5)]


def test_drift_against_earlier_batches(spark, tmp_path):
    # In units of ln 10, the labels are 2, 2, 4, 4 in the first batch and 4, 4 in the second.
    rows = enumerate([(0, 99), (0, 9999), (1, 9999)] * 2)
    trips = (
        make_trip(i, batch_id=batch_id, trip_duration=seconds)
        for i, (batch_id, seconds) in rows
    )
    add_parquet_file(tmp_path, "trips", trips)
    drift_df = exploration.batch_stats_drift(spark, tmp_path)
    first, second = collect_sorted(
        drift_df.filter("column_name = 'log_trip_duration'").drop("column_name")
    )
    ln10, stddev = math.log(10), math.sqrt(4 / 3)
    assert first == approx((0, 4, 3 * ln10, 0, None, None, None))
    assert second == approx((1, 2, 4 * ln10, 4, 3 * ln10, stddev * ln10, 1 / stddev))


def test_tied_candidates_share_rank(spark, tmp_path):
    base_row = {"version_id": 1, "recipe": "option1", "params": "{}"}
    errors = enumerate([[0.75, 0.75], [0.25, 0.75], [0.5, 0.5]])
    add_parquet_file(
        tmp_path,
        "search_scores",
        (base_row | {"candidate_id": i, "fold_mae": mae} for i, mae in errors),
    )
    columns = ("candidate_id", "mean_test_score", "std_test_score", "rank_test_score")
    expected = [(0, -0.75, 0, 3), (1, -0.5, 0.25, 1), (2, -0.5, 0, 1)]
    assert (
        collect_sorted(versioning.rank_candidates(spark, tmp_path), *columns)
        == expected
    )


def test_one_hot_encodes_high_cardinality_vendor_ids(spark, tmp_path):
    add_parquet_file(tmp_path, "trips", (make_trip(i, vendor_id=i) for i in range(600)))
    add_parquet_file(
        tmp_path,
        "holdout_trips",
        [make_trip(0, vendor_id=598), make_trip(1, vendor_id=600)],
    )
    encoded_rows = collect_sorted(preprocessing.one_hot_encode(spark, tmp_path))
    assert encoded_rows == [
        (0, "1", "0" * 598 + "10", "", "0" * 597 + "10"),
        (1, "1", "0" * 600, "", "0" * 599),
    ]


def test_approx_trim_bounds_are_independent_of_row_order(spark, tmp_path):
    trips = make_random_trips(9000)
    for name, rows in (("forwards", trips), ("backwards", trips[::-1])):
        add_parquet_file(tmp_path / name, "trips", rows)
    forward_df, reversed_df = (
        preparation.approx_trim(spark, tmp_path / name)
        for name in ("forwards", "backwards")
    )
    assert collect_sorted(forward_df) == collect_sorted(reversed_df)
