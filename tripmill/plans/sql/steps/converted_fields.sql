-- The fields of $1 with their text `raw` read as each type.
SELECT *,
  try_cast(nullif(regexp_extract(raw, '^ *([+-]?\d+)(\.0)? *$', 1), '') AS BIGINT) AS whole,
  if(regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
    try_cast(trim(raw) AS DOUBLE), NULL) AS fractional,
  if(regexp_full_match(raw, ' *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d *'),
    try_strptime(replace(trim(raw), 'T', ' '), '%Y-%m-%d %H:%M:%S'), NULL) AS moment
FROM $1
