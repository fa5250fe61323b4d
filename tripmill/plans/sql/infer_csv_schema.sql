WITH texts AS (SELECT * FROM @csv_fields()),
tallies AS (
  SELECT file_path, column_no, count(*) AS n, count(raw) AS n_present,
    count(whole) FILTER (raw NOT LIKE '%.%') AS n_integers, count(fractional) AS n_numbers,
    count(*) FILTER (lower(raw) IN ('true', 'false')) AS n_booleans
  FROM @converted_fields(texts) GROUP BY ALL
), headers AS (
  SELECT file_path, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
  FROM @csv_records() WHERE record_no = -1
)
SELECT file_path, column_no::INTEGER AS column_no, column_name,
  CASE WHEN n_integers = n THEN 'INTEGER' WHEN n_booleans = n THEN 'BOOLEAN'
       WHEN n_numbers = n_present THEN 'REAL' ELSE 'TEXT' END AS stored_type,
  coalesce(n, 0) AS n_records, coalesce(n - n_present, 0) AS n_missing
FROM headers LEFT JOIN tallies USING (file_path, column_no)
