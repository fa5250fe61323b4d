"""Tests for chart report history and density curves."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.support import make_random_trips, create_trips_df, collect_sorted
from tripmill.commands import evaluate, train
from tripmill.operators import distributions
from tripmill.plans.exploration import chart_reports
from tripmill.reports import read_chart_history
from tripmill.workspace import Workspace

ROW_ID = pc.field("row_id")


@pytest.fixture(scope="module")
def report(spark, odd_data) -> list:
    return chart_reports(spark, odd_data).collect()


def test_commands_preserve_chart_history(spark):
    workspace = Workspace(spark, history=create_trips_df(spark, make_random_trips(60)))
    train(workspace, "LR", end=120, charts=True)
    evaluate(workspace, workspace.store.trips(), charts=True)
    counts_df = read_chart_history(workspace).where(
        "stage = 'raw' AND statistic = 'trip_count'"
    )
    totals_df = counts_df.groupBy("reported_at", "command").sum("figure")
    assert [row[1:] for row in collect_sorted(totals_df)] == [
        ("train", 40),
        ("test", 60),
    ]


def test_density_curves_match_exact_kde_with_far_fewer_bins_than_values(
    spark, monkeypatch
):
    original_pool_series = distributions._pool_series
    bin_counts = []

    def spy_pool_series(values):
        bins_df, series = original_pool_series(values)
        bin_counts.append(bins_df.count())
        return bins_df, series

    monkeypatch.setattr(distributions, "_pool_series", spy_pool_series)
    df = spark.range(30_000).selectExpr("if(id = 0, 400, sqrt(id)) AS size")
    curve = distributions.density_curves(df, ["size"]).toPandas()
    values = df.toPandas()["size"].to_numpy()
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((curve.x.to_numpy()[:, None] - values) / bandwidth) ** 2)
    heights = kernels.sum(axis=1) / np.sqrt(2 * np.pi) / bandwidth * np.ptp(values) / 50
    assert list(curve.height) == approx(
        list(heights * (heights >= 1e-9)), rel=1e-10, abs=0
    )
    assert len(curve) == 200 and bin_counts[0] < 1500
