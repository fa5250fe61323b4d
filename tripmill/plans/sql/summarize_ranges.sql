WITH ranged AS (
  SELECT trips.*, request_id
  FROM trips JOIN train_requests ON row_id >= range_start AND coalesce(row_id < range_end, true)
)
SELECT * FROM @range_statistics(ranged)
