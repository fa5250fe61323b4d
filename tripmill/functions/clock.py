"""Calendar features derived from wall-clock timestamps."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.values import any_of


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract ``day_of_week`` (Monday is 0), ``hour`` and ``month`` from a timestamp."""
    return {
        "day_of_week": F.weekday(timestamp),
        "hour": F.hour(timestamp),
        "month": F.month(timestamp),
    }


def is_in_hour_ranges(
    timestamp: Column | str, hour_ranges: Iterable[tuple[int, int]]
) -> Column:
    """Check whether the hour is in any of the inclusive ranges; (7, 9) includes 09:59."""
    return any_of(F.hour(timestamp).between(start, end) for start, end in hour_ranges)
