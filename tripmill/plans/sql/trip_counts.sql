SELECT stage, hour(pickup_datetime)::INTEGER AS hour, month(pickup_datetime)::INTEGER AS month,
  (isodow(pickup_datetime) - 1)::INTEGER AS day_of_week, count(*) AS trip_count
FROM @staged_trips() WHERE pickup_datetime IS NOT NULL GROUP BY ALL
