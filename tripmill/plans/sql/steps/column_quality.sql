-- Completeness and uniqueness of the stored columns, per value of $1.
SELECT $1 AS part, column_name, count(*) AS n_rows, count(item) AS non_null,
  n_rows - non_null AS n_null,
  ((20000 * non_null + n_rows) // (2 * n_rows)) / 10000 AS completeness,
  count(DISTINCT item) AS n_unique, n_rows - n_unique AS duplicates,
  ((20000 * n_unique + n_rows) // (2 * n_rows)) / 10000 AS uniqueness
FROM @trip_values(trips)
GROUP BY part, column_name
