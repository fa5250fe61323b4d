-- Every non-empty CSV line with its fields and its file's header. The header has record_no -1.
SELECT *, first(fields) OVER file AS names, row_number() OVER file - 2 AS record_no
FROM (
  SELECT *, [
    if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
  ] AS fields
  FROM csv_lines WHERE line_text != ''
)
WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
