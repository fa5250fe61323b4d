"""Distances and grid cells. A point is a (latitude, longitude) pair of columns, in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Earth's mean radius.
EARTH_RADIUS_KM = 6371.0088
OUTSIDE_GRID = -1

Point = tuple[Column, Column]


def point(prefix: str) -> Point:
    """Return the ``<prefix>_latitude`` and ``<prefix>_longitude`` columns as a point."""
    return F.col(f"{prefix}_latitude"), F.col(f"{prefix}_longitude")


def has_valid_coordinates(location: Point) -> Column:
    """Check whether both coordinates are in range: false for NaN, null for null."""
    latitude, longitude = location
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def _haversine(start: Point, end: Point) -> Column:
    """Return the squared sine of half the central angle between two points."""
    lat1, lon1, lat2, lon2 = (F.radians(degrees) for degrees in (*start, *end))
    lat_term = F.pow(F.sin((lat2 - lat1) * 0.5), 2)
    lon_term = F.pow(F.sin((lon2 - lon1) * 0.5), 2)
    return lat_term + F.cos(lat1) * F.cos(lat2) * lon_term


def haversine_km(start: Point, end: Point) -> Column:
    """Return the great-circle distance between two points that pass ``has_valid_coordinates``."""
    half_angle = F.asin(F.sqrt(_haversine(start, end)))
    # For antipodal points, rounding error can push the sine above 1, making asin return NaN.
    return F.nanvl(half_angle, F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def within_km(location: Point, center: tuple[float, float], radius_km: float) -> Column:
    """Check whether ``location`` is at most ``radius_km`` from a fixed ``center``."""
    latitude, longitude = center
    angle = min(radius_km / EARTH_RADIUS_KM, math.pi)
    # Prefilter on latitude so that most rows skip the trigonometry.
    lat_margin = math.degrees(angle) * 1.001
    in_lat_range = location[0].between(latitude - lat_margin, latitude + lat_margin)
    haversine = _haversine(location, (F.lit(latitude), F.lit(longitude)))
    return in_lat_range & (haversine <= math.sin(angle / 2) ** 2)


def grid_cell(
    location: Point,
    center: tuple[float, float],
    size_degrees: tuple[float, float],
    shape: tuple[int, int],
) -> Column:
    """Return the cell index in a grid around ``center``, row-major from the south-west corner.

    A cell includes its south and west edges. Points outside the grid get ``OUTSIDE_GRID``.
    """
    row, column = (
        _grid_axis_index(*axis)
        for axis in zip(location, center, size_degrees, shape, strict=True)
    )
    return F.coalesce(row * shape[1] + column, F.lit(OUTSIDE_GRID))


def _grid_axis_index(
    coordinate: Column, center: float, width: float, n_cells: int
) -> Column:
    low, high = center - width / 2, center + width / 2
    index = F.least(
        ((coordinate - low) / ((high - low) / n_cells)).cast("int"), F.lit(n_cells - 1)
    )
    return F.when((coordinate >= low) & (coordinate < high), index)
