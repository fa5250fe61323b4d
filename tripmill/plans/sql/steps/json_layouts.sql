-- The readable bodies of $1: arrays or objects that hold nothing but objects.
SELECT file_path, document, json_type(document) = 'ARRAY' AS by_record
FROM (SELECT file_path, try_cast(body AS JSON) AS document FROM $1)
WHERE json_type(document) IN ('ARRAY', 'OBJECT')
  AND len([kind FOR kind IN json_type(document, '$[*]') IF kind != 'OBJECT']) = 0
  AND len([kind FOR kind IN json_type(document, '$.*') IF kind != 'OBJECT']) = 0
