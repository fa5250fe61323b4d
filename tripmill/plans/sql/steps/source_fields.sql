-- The fields of all text sources, by source_type.
WITH replies AS (SELECT url AS file_path, body FROM api_responses WHERE http_status = 200)
SELECT 'csv' AS source_type, file_path, record_no, column_name, raw FROM @csv_fields()
UNION ALL SELECT 'json', file_path, record_no, column_name, raw FROM @json_fields(json_files)
UNION ALL SELECT 'api', file_path, record_no, column_name, raw FROM @json_fields(replies)
