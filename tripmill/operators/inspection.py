"""Profiling and cleaning of raw trips, the first step of every training and test run."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.operators.cleaning import TrimSummary, TrimBounds, evaluate_trim, fit_trim
from tripmill.operators.features import feature_rows
from tripmill.operators.quality import column_quality
from tripmill.runtime import run_in_parallel, create_small_dataframe
from tripmill.schema import TRIP_COLUMNS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class InspectionResult:
    """Raw ``trips`` with their ``quality`` metrics, trim bounds, row counts and ``features``."""

    trips: DataFrame
    quality: DataFrame | None
    bounds: TrimBounds
    n_rows: int
    n_clean: int
    features: DataFrame


def measure_quality(trips: DataFrame) -> DataFrame:
    """Eagerly compute ``column_quality`` for the trip columns, so it can run with other jobs."""
    quality = column_quality(trips, TRIP_COLUMNS)
    return create_small_dataframe(trips.sparkSession, quality.collect(), quality.schema)


def inspect_trips(
    trips: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    bounds: TrimBounds | None = None,
    profile: bool = True,
) -> InspectionResult:
    """Profile raw trips and summarize trimming in parallel, fitting ``bounds`` if not given."""

    def summarize_trim() -> TrimSummary:
        return evaluate_trim(trips, bounds, rules) if bounds else fit_trim(trips, rules)

    quality, trim = run_in_parallel(
        trips.sparkSession,
        lambda: measure_quality(trips) if profile else None,
        summarize_trim,
    )
    logger.info(
        "%d of %d rows are clean under %s", trim.n_clean, trim.n_rows, trim.bounds
    )
    features = feature_rows(trips, trim.bounds, rules)
    return InspectionResult(
        trips, quality, trim.bounds, trim.n_rows, trim.n_clean, features
    )
