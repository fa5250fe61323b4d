SELECT row_id, row_number() OVER arrival - 1 AS row_no, (ntile(5) OVER arrival)::INTEGER AS fold
FROM @vetted_trips(trips, NULL) WHERE failed_step > 6
WINDOW arrival AS (ORDER BY row_id)
