-- One row per CSV record and header position. `raw` is NULL for an absent or missing field.
SELECT file_path, line_no, record_no, column_no, names[column_no] AS column_name,
  if(fields[column_no] IN ('', 'NA', 'NaN'), NULL, fields[column_no]) AS raw
FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM @csv_records())
WHERE record_no >= 0
