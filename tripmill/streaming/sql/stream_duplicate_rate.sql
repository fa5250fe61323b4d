SELECT pickup_datetime::DATE AS pickup_date, count(*) AS n_rows,
  count(*) - count(DISTINCT trip) AS n_duplicates, n_duplicates / n_rows AS duplicate_rate
FROM @present_trips(trips) WHERE pickup_datetime IS NOT NULL GROUP BY pickup_date
