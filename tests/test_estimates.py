"""Tests that approximate jobs stay within their error bounds relative to exact results."""

import numpy as np
import pytest

from tests.support import connect_duckdb, to_sorted_pandas
from tripmill.definitions import load_sql_definition
from tripmill.operators.features import feature_columns
from tripmill.plans import preparation, profiling
from tripmill.schema import COORDINATES, TRIP_COLUMNS
from tripmill.workspace import Workspace


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    estimate: float, values, probability: float, rank_error: float
) -> None:
    assert (values < estimate - 1e-12).sum() <= (probability + rank_error) * len(
        values
    ) + 1
    assert (values <= estimate + 1e-12).sum() >= (probability - rank_error) * len(
        values
    ) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    actual = to_sorted_pandas(
        profiling.approx_uniqueness(spark, data_dir), "column_name"
    )
    exact = (
        connect_duckdb(data_dir)
        .sql(load_sql_definition("quality_summary"))
        .order("column_name")
        .df()
    )
    assert actual[["n_rows", "non_null"]].equals(exact[["n_rows", "non_null"]])
    assert (
        abs(actual.approx_unique - exact.n_unique)
        <= np.maximum(0.05 * exact.n_unique, 1)
    ).all()
    assert (actual.approx_uniqueness == actual.approx_unique / actual.n_rows).all()


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    trips = connect_duckdb(data_dir).table("trips").df()
    actual = profiling.approx_percentiles(spark, data_dir).collect()
    assert len(actual) == 25
    for row in actual:
        values = trips[row.column_name].dropna()
        assert row.n_values == len(values)
        assert_near_quantile(row.figure, values, row.pct / 100, 0.001)


def test_approx_trim_bounds_and_row_counts(spark, data_dir, tmp_path):
    duration_trim, distance_trim = preparation.approx_trim(
        spark, data_dir, tmp_path
    ).collect()

    def verify_and_get_mask(trim, values):
        assert_near_quantile(trim.low_bound, values, 0.01, 0.0005)
        assert_near_quantile(trim.high_bound, values, 0.995, 0.0005)
        in_bounds = (values >= trim.low_bound - 1e-12) & (
            values <= trim.high_bound + 1e-12
        )
        assert (trim.rows_in, trim.rows_out) == (len(values), in_bounds.sum())
        return in_bounds

    trips = (
        connect_duckdb(data_dir).table("trips").df().dropna(subset=list(TRIP_COLUMNS))
    )
    trips = trips[verify_and_get_mask(duration_trim, trips.trip_duration)]
    trips = trips[(trips.passenger_count <= 6) & trips.trip_duration.between(60, 43200)]
    coords = trips[list(COORDINATES)].to_numpy()
    lon1, lat1, lon2, lat2 = np.radians(
        coords[(abs(coords) <= [180, 90, 180, 90]).all(axis=1)]
    ).T
    hav_lat = np.sin((lat2 - lat1) / 2) ** 2
    hav_lon = np.sin((lon2 - lon1) / 2) ** 2
    distance_km = (
        2
        * 6371.0088
        * np.arcsin(np.sqrt(hav_lat + np.cos(lat1) * np.cos(lat2) * hav_lon))
    )
    verify_and_get_mask(distance_trim, np.log1p(distance_km))
    features_df = spark.read.parquet(
        Workspace(spark, tmp_path).ledger("features").pattern("features")
    )
    assert (features_df.count(), features_df.columns[1:]) == (
        distance_trim.rows_out,
        feature_columns(),
    )
