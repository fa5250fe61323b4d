"""Chart data for a training or test run, computed over any number of datasets."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.operators import distributions, traffic
from tripmill.operators.cleaning import clean_per_group, with_log_distance
from tripmill.runtime import run_in_parallel

CHART_COLUMNS = ("trip_duration", "log_haversine")


def trip_histograms(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return distributions.histograms(with_log_distance(trips), CHART_COLUMNS, by)


def trip_densities(
    trips: DataFrame, by: Sequence[str] = (), approximate: bool = False
) -> DataFrame:
    return distributions.density_curves(
        with_log_distance(trips), CHART_COLUMNS, by, approximate
    )


def trip_boxes(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    unpivoted = trips.selectExpr(
        *by,
        """stack(2, 'passengers_by_vendor', vendor_id, passenger_count,
                    'duration_by_passengers', passenger_count, trip_duration)
           AS (chart, group_value, measured)""",
    )
    return distributions.box_stats(unpivoted, [*by, "chart", "group_value"], "measured")


class Panel(NamedTuple):
    """A chart's aggregation function and the columns identifying each ``series`` and ``point``."""

    compute: Callable[[DataFrame, Sequence[str]], DataFrame]
    series: str
    point: str


def _weekday_series(trips: DataFrame, by: Sequence[str]) -> DataFrame:
    return traffic.weekday_duration(trips, by).withColumn(
        "column_name", F.lit("trip_duration")
    )


PANELS = {
    "hourly_profile": Panel(traffic.hourly_profile, "month", "hour"),
    "weekday_duration": Panel(_weekday_series, "column_name", "day_of_week"),
    "histograms": Panel(trip_histograms, "column_name", "bin_no"),
    "density_curves": Panel(trip_densities, "column_name", "point_no"),
    "box_stats": Panel(trip_boxes, "chart", "group_value"),
}


def compute_chart_data(
    trips: DataFrame, by: Sequence[str], rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per group, ``stage``, ``panel``, ``series``, ``point`` and ``statistic``.

    The 'raw' stage covers all trips, and 'clean' those left after cleaning with per-group quantiles.
    """
    stages = {"raw": trips, "clean": clean_per_group(trips, by, rules)}
    raw, clean = (df.withColumn("stage", F.lit(stage)) for stage, df in stages.items())
    combined = raw.unionByName(clean)
    keys = [*by, "stage"]

    def compute_panel(name: str, panel: Panel) -> DataFrame:
        panel_df = panel.compute(combined, keys)
        stat_columns = panel_df.drop(*keys, panel.series, panel.point).columns
        stack_args = ", ".join(
            f"'{column}', double({column})" for column in stat_columns
        )
        return panel_df.selectExpr(
            *(*keys, f"'{name}' AS panel"),
            *(f"string({panel.series}) AS series", f"bigint({panel.point}) AS point"),
            f"stack({len(stat_columns)}, {stack_args}) AS (statistic, figure)",
        )

    panel_dfs = run_in_parallel(
        trips.sparkSession, *(partial(compute_panel, *item) for item in PANELS.items())
    )
    return reduce(DataFrame.union, panel_dfs)
