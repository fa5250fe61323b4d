-- One row per field of the readable bodies of $1, in either layout.
WITH parts AS (
  SELECT file_path, by_record,
    unnest(if(by_record, range(json_array_length(document)::BIGINT)::VARCHAR[], json_keys(document))) AS outer_key,
    unnest(if(by_record, json_extract(document, '$[*]'), json_extract(document, '$.*'))) AS part
  FROM @json_layouts($1)
), cells AS (
  SELECT file_path, by_record, outer_key, unnest(json_keys(part)) AS inner_key,
    unnest(json_extract_string(part, '$.*')) AS raw, unnest(if(by_record, [1], [])) AS even_if_empty
  FROM parts
)
SELECT file_path, if(by_record, inner_key, outer_key) AS column_name, raw,
  dense_rank() OVER (PARTITION BY file_path ORDER BY if(by_record, outer_key, inner_key)::BIGINT) - 1
    AS record_no
FROM cells
