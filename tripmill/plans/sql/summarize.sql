WITH everything AS (SELECT *, 0 AS request_id FROM trips)
SELECT * EXCLUDE (request_id) FROM @range_statistics(everything)
