SELECT * REPLACE (row_id + (SELECT coalesce(max(row_id) + 1, 0) FROM trips) AS row_id)
FROM @requested_records('parquet')
