"""Test the physical plan properties that determine whether a job scales."""

import re
from types import SimpleNamespace

import pytest

from tests.support import (
    add_parquet_file,
    assert_tables_equal,
    get_physical_plan,
    make_random_trips,
    session_setting,
)
from tripmill.operators.cleaning import TrimBounds
from tripmill.operators.features import feature_table
from tripmill.operators.traffic import weekday_duration
from tripmill.plans import exploration, loading, preprocessing, profiling
from tripmill.plans.common import read_stored_trips
from tripmill.runtime import new_folder, shared_folder, prefetch_results
from tripmill.sources import loader


def test_feature_table_is_single_jvm_stage_with_filter_pushdown(spark, small_data):
    bounds = TrimBounds(100.0, 3000.0, 0.1, 3.0)
    plan = get_physical_plan(
        feature_table(read_stored_trips(spark, small_data), bounds)
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "LessThanOrEqual(passenger_count,6)" in plan


def test_weekday_duration_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(weekday_duration(read_stored_trips(spark, small_data)))
    assert (
        "ReadSchema: struct<pickup_datetime:timestamp_ntz,trip_duration:bigint>" in plan
    )


def test_range_filters_are_pushed_down_to_scan(spark, tmp_path):
    add_parquet_file(tmp_path, "trips", make_random_trips(30))
    ranges = [{"range_start": 10, "range_end": 40}, {"range_start": 70}]
    add_parquet_file(
        tmp_path,
        "train_requests",
        ({"request_id": i} | bounds for i, bounds in enumerate(ranges)),
    )
    [pushed_filters] = re.findall(
        "PushedFilters: .*", get_physical_plan(loading.scan_ranges(spark, tmp_path))
    )
    expected_filters = (
        "GreaterThanOrEqual(row_id,10)",
        "LessThan(row_id,40)",
        "GreaterThanOrEqual(row_id,70)",
    )
    assert all(predicate in pushed_filters for predicate in expected_filters)


def test_splitting_hot_file_requests_across_tasks_preserves_batches(
    spark, small_data, monkeypatch
):
    expected = loading.add_data(spark, small_data).toArrow()
    monkeypatch.setattr(loader, "REQUESTS_PER_TASK", 1)
    assert_tables_equal(loading.add_data(spark, small_data).toArrow(), expected)


@pytest.mark.parametrize(
    "job",
    [
        exploration.density_curves,
        exploration.grid_cell_demand,
        preprocessing.impute_coordinates,
        profiling.batch_overlap,
    ],
    ids=lambda job: job.__name__,
)
def test_grid_and_variant_jobs_avoid_cross_joins(spark, small_data, job):
    plan = get_physical_plan(job(spark, small_data))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_new_folder_uses_session_checkpoint_dir(spark, tmp_path):
    shared_folder(spark)
    with session_setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        with session_setting(spark, "spark.checkpoint.dir", str(tmp_path)):
            assert new_folder(spark, "stage").startswith(f"{tmp_path}/")


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_prefetch_limits_lookahead_and_preserves_order(spark):
    numbers = iter(range(100))
    results = prefetch_results(spark, (lambda i=i: i for i in numbers), lookahead=3)
    assert [next(results), next(results)] == [0, 1]
    assert next(numbers) == 5
