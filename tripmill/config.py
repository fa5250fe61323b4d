"""The business rules for trips. The defaults describe New York City."""

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class TripRules:
    """Trip validation thresholds, and the locations and hours used to derive features.

    Ranges are inclusive. Points and grid sizes are (latitude, longitude).
    """

    duration_quantiles: tuple[float, float] = (0.01, 0.995)
    distance_quantiles: tuple[float, float] = (0.01, 0.995)
    max_passengers: int = 6
    duration_limits: tuple[int, int] = (60, 43200)
    min_completeness: float = 0.75
    rush_hours: tuple[tuple[int, int], ...] = ((7, 9), (16, 19))
    airports: tuple[tuple[float, float], ...] = (
        (40.6413, -73.7781),
        (40.6895, -74.1745),
    )
    airport_radius_km: float = 2.0
    grid_center: tuple[float, float] = (40.7831, -73.9712)
    grid_degrees: tuple[float, float] = (0.15, 0.15)
    grid_shape: tuple[int, int] = (7, 7)

    @classmethod
    def from_json(cls, text: str) -> "TripRules":
        """Build rules from a JSON object, using the defaults for omitted fields."""
        return cls(
            **{
                name: _lists_to_tuples(value)
                for name, value in json.loads(text).items()
            }
        )


def _lists_to_tuples(value):
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


DEFAULT_RULES = TripRules()
DEFAULT_SEED = 42
