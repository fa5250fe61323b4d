"""Tests that jobs handle empty input with an empty or zero/null result, or a clear error."""

import pytest

from tests.support import TABLE_SCHEMAS, add_parquet_file, collect_sorted
from tripmill.errors import RequestRejectedError
from tripmill.jobs import discover_jobs
from tripmill.plans import profiling


@pytest.fixture(scope="module")
def no_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        add_parquet_file(data_dir, table, [])
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["summarize", "train_auto", "fit_forest", "knn_regress"]
)
def test_job_rejects_empty_input(spark, no_data, name):
    with pytest.raises(RequestRejectedError, match="empty_range"):
        discover_jobs()[name](spark, no_data)


@pytest.mark.parametrize(
    "job", [profiling.quality_summary, profiling.approx_uniqueness]
)
def test_profiling_reports_zeros_for_every_column(spark, no_data, job):
    metrics = collect_sorted(job(spark, no_data).drop("column_name"))
    assert len(metrics) == 11
    assert all(set(row) == {0} for row in metrics)


@pytest.mark.parametrize("name", ["chart_reports", "select_model_family"])
def test_job_returns_empty_result(spark, no_data, name):
    assert discover_jobs()[name](spark, no_data).isEmpty()


def test_ingest_train_test_returns_zero_counts_and_null_metrics(spark, no_data):
    assert collect_sorted(discover_jobs()["ingest_train_test"](spark, no_data)) == [
        (0, 0, 0, 0, None, None)
    ]
