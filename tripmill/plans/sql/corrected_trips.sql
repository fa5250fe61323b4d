WITH versions AS (
  SELECT id, count(*) AS n_rows, count(DISTINCT trip) AS n_versions,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
  FROM @present_trips(trips)
  GROUP BY id
), changes AS (
  SELECT id, column_name
  FROM @trip_values(trips)
  GROUP BY id, column_name
  HAVING count(DISTINCT [item]) > 1
)
SELECT versions.*, string_agg(column_name, ',' ORDER BY column_name) AS changed_columns
FROM versions JOIN changes USING (id)
GROUP BY ALL
