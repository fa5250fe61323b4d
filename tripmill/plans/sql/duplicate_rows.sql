SELECT row_id, batch_id, min(row_id) OVER copies AS first_row_id,
  row_number() OVER copies - 1 AS copy_no
FROM @present_trips(trips)
WINDOW copies AS (PARTITION BY trip ORDER BY row_id)
QUALIFY copy_no > 0
