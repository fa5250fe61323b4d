-- The durations and log distances of both stages.
UNPIVOT (SELECT stage, trip_duration::DOUBLE AS trip_duration, log_haversine FROM @staged_trips())
ON trip_duration, log_haversine INTO NAME column_name VALUE v
