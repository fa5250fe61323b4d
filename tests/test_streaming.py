"""Tests that streaming output is independent of batching, arrival order and restarts."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.support import (
    add_parquet_file,
    make_random_trips,
    collect_sorted,
)
from tripmill.sources.files import Folder
from tripmill.sources.ledger import Ledger
from tripmill.streaming import ingest, monitors, scoring
from tripmill.workspace import Workspace

STREAMED_TABLES = {
    ingest.stream_ingest: "trips",
    ingest.stream_ingest_files: "json_files",
    monitors.stream_trip_counts: "trips",
    monitors.stream_quality_monitor: "trips",
    monitors.stream_duplicate_rate: "trips",
    scoring.stream_features: "holdout_trips",
    scoring.stream_daily_error: "holdout_trips",
}


def test_deduplicates_redelivered_rows_across_runs(spark, tmp_path):
    trips = make_random_trips(60)
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "work"
    for chunk in (trips[:40], trips[20:]):
        add_parquet_file(data_dir, "trips", chunk)
        log_df = ingest.stream_ingest(spark, data_dir, work_dir)
    assert collect_sorted(log_df, "batch_id", "batch_size", "num_duplicates") == [
        (0, 50, 0),
        (1, 10, 0),
    ]
    assert Workspace(spark, work_dir).store.trips().count() == 60


def test_deduplicates_redelivered_rows_within_one_run(spark, tmp_path):
    trips = make_random_trips(60)
    for chunk in (trips[:40], trips[20:]):
        add_parquet_file(tmp_path, "trips", chunk)
    log_df = ingest.stream_ingest(spark, tmp_path)
    assert collect_sorted(log_df, "batch_id", "batch_size", "num_duplicates") == [
        (0, 50, 0),
        (1, 10, 0),
    ]


def test_rejected_files_are_recorded(spark, odd_data, tmp_path):
    ingest.stream_ingest_files(spark, odd_data, tmp_path)
    ledger = Ledger(Folder(spark, tmp_path) / "arrived_files")
    reasons = dict(ledger.read("refused", "file_path string, reason string").collect())
    unreadable = ("cut.json", "trailing.json", "mixed.json", "error.json")
    assert reasons == dict.fromkeys(unreadable, "unreadable") | {
        "foreign.json": "bad_schema",
        "empty.json": "empty_file",
    }


@pytest.mark.parametrize("job", [scoring.stream_features, scoring.stream_predict])
def test_restart_reuses_state_fitted_on_store(spark, tmp_path, job):
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "work"
    add_parquet_file(data_dir, "trips", make_random_trips(40))
    add_parquet_file(data_dir, "holdout_trips", make_random_trips(100, seed=1))
    first_run_rows = collect_sorted(job(spark, data_dir, work_dir).drop("row_id"))

    add_parquet_file(
        data_dir, "trips", make_random_trips(900, seed=2, first_row_id=1000)
    )
    add_parquet_file(
        data_dir, "holdout_trips", make_random_trips(100, seed=1, first_row_id=1000)
    )
    assert collect_sorted(job(spark, data_dir, work_dir).drop("row_id")) == sorted(
        2 * first_run_rows
    )
