"""The six data quality rules that filter trips before modeling.

A trip is *clean* if it passes the first four: no missing values, duration within the table's
duration quantiles, passenger count within the maximum, and duration within fixed limits. It is
*usable* if it also passes the last two: valid coordinates, and distance within the distance
quantiles. Each pair of quantiles is computed over the rows that pass the preceding rules.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.geo import haversine_km, has_valid_coordinates, point
from tripmill.functions.sql_text import numbers
from tripmill.functions.values import all_of, prevent_inlining, is_missing
from tripmill.operators.joins import join_lookup
from tripmill.operators.quantiles import (
    CELLS_PER_SCAN,
    OrderStatistics,
    grouped_quantiles,
    compute_quantiles,
)
from tripmill.operators.subsets import ALL_ROWS, Subsets
from tripmill.schema import TRIP_SCHEMA

CLEAN_STEPS = ("incomplete", "duration_quantiles", "passengers", "duration_limits")
ALL_STEPS = (*CLEAN_STEPS, "bad_coordinates", "distance_quantiles")
# Covers the log distance between any two points on Earth.
LOG_DISTANCE_RANGE = (0.0, 10.0)


@dataclass(frozen=True)
class TrimBounds:
    """Inclusive bounds on ``trip_duration`` and ``log_haversine``. ``None`` rejects every row."""

    duration_low: float | None = None
    duration_high: float | None = None
    distance_low: float | None = None
    distance_high: float | None = None


@dataclass(frozen=True)
class TrimSummary:
    """A table's trim bounds, total row count and clean row count."""

    bounds: TrimBounds
    n_rows: int
    n_clean: int


_BOUND_COLUMNS = [bound.name for bound in fields(TrimBounds)]


@cache
def _passes_steps(rules: TripRules, *steps: str) -> Column:
    """Build a predicate for rows that pass all ``steps``. Quantile steps need the bound columns."""
    if len(steps) > 1:
        return all_of(_passes_steps(rules, step) for step in steps)
    match steps[0]:
        case "incomplete":
            return all_of(~is_missing(column) for column in TRIP_SCHEMA)
        case "duration_quantiles":
            return F.expr(
                "trip_duration >= duration_low AND trip_duration <= duration_high"
            )
        case "passengers":
            return F.col("passenger_count") <= rules.max_passengers
        case "duration_limits":
            return F.col("trip_duration").between(*rules.duration_limits)
        case "bad_coordinates":
            return has_valid_coordinates(point("pickup")) & has_valid_coordinates(
                point("dropoff")
            )
        case "distance_quantiles":
            return F.expr(
                "log_haversine >= distance_low AND log_haversine <= distance_high"
            )
    raise ValueError(f"no cleaning step is called {steps[0]!r}")


@cache
def distance_km() -> Column:
    """Return the pickup-to-dropoff distance, or null if a coordinate is missing or out of range."""
    pickup = point("pickup")
    dropoff = point("dropoff")
    return F.when(
        has_valid_coordinates(pickup) & has_valid_coordinates(dropoff),
        haversine_km(pickup, dropoff),
    )


def with_log_distance(trips: DataFrame) -> DataFrame:
    """Add ``log_haversine``, which is ln(1 + ``distance_km``)."""
    return trips.withColumn("log_haversine", prevent_inlining(F.log1p(distance_km())))


def _with_bounds(
    trips: DataFrame, bounds: Sequence[TrimBounds], subset_sql: str = "0"
) -> DataFrame:
    """Add the bounds of each row's subset as literals that Catalyst folds into the filters."""
    return trips.withColumns(
        {
            name: F.expr(
                f"{numbers(getattr(subset_bounds, name) for subset_bounds in bounds)}[{subset_sql}]"
            )
            for name in _BOUND_COLUMNS
        }
    )


def _filter_before_distance_trim(
    trips_with_bounds: DataFrame, rules: TripRules
) -> DataFrame:
    return with_log_distance(
        trips_with_bounds.filter(_passes_steps(rules, *CLEAN_STEPS, "bad_coordinates"))
    )


def _filter_usable(trips_with_bounds: DataFrame, rules: TripRules) -> DataFrame:
    trips_with_distance = _filter_before_distance_trim(trips_with_bounds, rules)
    return trips_with_distance.filter(_passes_steps(rules, "distance_quantiles")).drop(
        *_BOUND_COLUMNS
    )


def _compute_duration_quantiles(
    trips: DataFrame, subsets: Subsets, rules: TripRules, rank_error: float = 0.0
) -> list[OrderStatistics]:
    """Compute duration quantiles per subset. Incomplete rows are counted as missing."""
    duration = F.when(_passes_steps(rules, "incomplete"), F.col("trip_duration"))
    subset_stats = compute_quantiles(
        trips.withColumn("trip_duration", duration),
        ["trip_duration"],
        rules.duration_quantiles,
        subsets,
        # With one-second bins covering a day and a half, a single scan is almost always enough.
        likely={"trip_duration": [(0, CELLS_PER_SCAN)]},
        rank_error=rank_error,
    )
    return [stats["trip_duration"] for stats in subset_stats]


def _compute_distance_quantiles(
    trips_with_bounds: DataFrame,
    subsets: Subsets,
    rules: TripRules,
    rank_error: float = 0.0,
) -> list[OrderStatistics]:
    """Compute log distance quantiles of the clean rows in each subset.

    Rows with invalid coordinates are counted as missing.
    """
    subset_stats = compute_quantiles(
        with_log_distance(trips_with_bounds.filter(_passes_steps(rules, *CLEAN_STEPS))),
        ["log_haversine"],
        rules.distance_quantiles,
        subsets,
        likely={"log_haversine": [LOG_DISTANCE_RANGE]},
        rank_error=rank_error,
    )
    return [stats["log_haversine"] for stats in subset_stats]


def _build_trim_bounds(
    rules: TripRules,
    durations: OrderStatistics,
    distances: OrderStatistics | None = None,
) -> TrimBounds:
    return TrimBounds(
        *map(durations.quantile, rules.duration_quantiles),
        *map((distances or OrderStatistics()).quantile, rules.distance_quantiles),
    )


def _compute_trim_summaries(
    trips: DataFrame, subsets: Subsets, rules: TripRules, rank_error: float = 0.0
) -> list[TrimSummary]:
    duration_stats = _compute_duration_quantiles(trips, subsets, rules, rank_error)
    trips_with_bounds = _with_bounds(
        trips,
        [_build_trim_bounds(rules, stats) for stats in duration_stats],
        subsets.part,
    )
    distance_stats = _compute_distance_quantiles(
        trips_with_bounds, subsets, rules, rank_error
    )
    return [
        TrimSummary(
            _build_trim_bounds(rules, durations, distances),
            n_rows=durations.size + durations.n_missing,
            n_clean=distances.size + distances.n_missing,
        )
        for durations, distances in zip(duration_stats, distance_stats, strict=True)
    ]


def fit_trim(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> TrimSummary:
    """Compute exact duration and distance bounds, collecting row counts in the same scans."""
    return _compute_trim_summaries(trips, ALL_ROWS, rules)[0]


def evaluate_trim(
    trips: DataFrame, bounds: TrimBounds, rules: TripRules = DEFAULT_RULES
) -> TrimSummary:
    """Count total and clean rows using previously fitted bounds."""
    counts = _with_bounds(trips, [bounds]).agg(
        F.count("*"), F.count_if(_passes_steps(rules, *CLEAN_STEPS))
    )
    return TrimSummary(bounds, *counts.first())


def fit_trim_bounds(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES, rank_error: float = 0.0
) -> TrimBounds:
    """Compute duration and distance bounds, exact or within ``rank_error`` (a fraction of rows)."""
    return _compute_trim_summaries(trips, ALL_ROWS, rules, rank_error)[0].bounds


def filter_by_steps(
    trips: DataFrame,
    steps: Sequence[str],
    bounds: TrimBounds | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the trips that pass all ``steps``, unchanged. Only quantile steps need ``bounds``."""
    df = with_log_distance(trips) if "distance_quantiles" in steps else trips
    filtered = _with_bounds(df, [bounds or TrimBounds()]).filter(
        _passes_steps(rules, *steps)
    )
    return filtered.select(*trips.columns)


def clean_trips(
    trips: DataFrame, bounds: TrimBounds | None = None, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the clean trips, unchanged. ``bounds`` defaults to the quantiles of ``trips``."""
    resolved_bounds = bounds or _build_trim_bounds(
        rules, _compute_duration_quantiles(trips, ALL_ROWS, rules)[0]
    )
    return filter_by_steps(trips, CLEAN_STEPS, resolved_bounds, rules)


def usable_trips(
    trips: DataFrame, bounds: TrimBounds | None = None, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the usable trips with ``log_haversine``. Supports streaming if ``bounds`` is given."""
    return _filter_usable(
        _with_bounds(trips, [bounds or fit_trim_bounds(trips, rules)]), rules
    )


def usable_per_subset(
    trips: DataFrame, subsets: Subsets, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the usable trips, trimmed by per-subset quantiles and tagged with ``subset``.

    Intended for a small number of ``subsets``.
    """
    tagged_trips = subsets.tag(trips)
    tagged_subsets = subsets.tagged()
    bounds = [
        summary.bounds
        for summary in _compute_trim_summaries(tagged_trips, tagged_subsets, rules)
    ]
    return _filter_usable(
        _with_bounds(tagged_trips, bounds, tagged_subsets.part), rules
    )


def _with_group_bounds(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    prefix: str,
    probabilities: tuple[float, float],
) -> DataFrame:
    named_probabilities = dict(
        zip((f"{prefix}_low", f"{prefix}_high"), probabilities, strict=True)
    )
    bounds = grouped_quantiles(df, by, column, named_probabilities).drop("n_values")
    return join_lookup(df, bounds, by, spread_by="row_id")


def clean_per_group(
    trips: DataFrame, by: Sequence[str], rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the clean trips, trimmed by per-group quantiles, for any number of groups."""
    complete_trips = trips.filter(_passes_steps(rules, "incomplete"))
    trips_with_bounds = _with_group_bounds(
        complete_trips, by, "trip_duration", "duration", rules.duration_quantiles
    )
    return trips_with_bounds.filter(_passes_steps(rules, *CLEAN_STEPS)).drop(
        *_BOUND_COLUMNS
    )


def usable_per_group(
    trips: DataFrame, by: Sequence[str], rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the usable trips, trimmed by per-group quantiles, for any number of groups."""
    clean = clean_per_group(trips, by, rules)
    trips_with_distance = with_log_distance(
        clean.filter(_passes_steps(rules, "bad_coordinates"))
    )
    trips_with_bounds = _with_group_bounds(
        trips_with_distance, by, "log_haversine", "distance", rules.distance_quantiles
    )
    return trips_with_bounds.filter(_passes_steps(rules, "distance_quantiles")).drop(
        *_BOUND_COLUMNS
    )


def with_drop_reason(
    trips: DataFrame, bounds: TrimBounds, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``reason``: the first step the row fails, or null if the row is usable."""
    reason = F.coalesce(
        *(
            F.when(~_passes_steps(rules, step).eqNullSafe(True), step)
            for step in ALL_STEPS
        )
    )
    enriched = with_log_distance(_with_bounds(trips, [bounds]))
    return enriched.select(*trips.columns, reason.alias("reason"))


def count_rows_per_step(
    trips: DataFrame, bounds: TrimBounds, rules: TripRules = DEFAULT_RULES
) -> dict[str, tuple[int, int]]:
    """Count the rows before and after each cleaning step in a single scan."""
    drop_counts = dict(
        with_drop_reason(trips, bounds, rules).groupBy("reason").count().collect()
    )
    counts, remaining = {}, sum(drop_counts.values())
    for step in ALL_STEPS:
        counts[step] = (remaining, remaining - drop_counts.get(step, 0))
        remaining = counts[step][1]
    return counts
