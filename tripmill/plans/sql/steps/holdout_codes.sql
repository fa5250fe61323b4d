-- The holdout's indicators for the categories of $1, after taking $2 from its vendor_id.
WITH known AS (
  SELECT *,
    ARRAY(SELECT DISTINCT passenger_count FROM $1 ORDER BY 1) AS parties,
    ARRAY(SELECT DISTINCT vendor_id FROM $1 ORDER BY 1) AS vendors
  FROM holdout_trips
)
SELECT row_id,
  array_to_string([if(passenger_count = one, '1', '0') FOR one IN parties], '') AS passenger_code,
  array_to_string([if(vendor_id - $2 = one, '1', '0') FOR one IN vendors], '') AS vendor_code
FROM known
