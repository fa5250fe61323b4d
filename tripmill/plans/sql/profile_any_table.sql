WITH cells AS (
  SELECT column_name, if(isnan(v), NULL, item) AS item, if(isnan(v), NULL, v) AS v,
    column_name NOT IN ('l_linenumber', 'l_returnflag', 'l_linestatus', 'l_shipdate') AS is_numeric
  FROM lineitem, LATERAL (VALUES
    ('l_orderkey', l_orderkey::VARCHAR, l_orderkey::DOUBLE),
    ('l_partkey', l_partkey::VARCHAR, l_partkey::DOUBLE),
    ('l_suppkey', l_suppkey::VARCHAR, l_suppkey::DOUBLE),
    ('l_linenumber', l_linenumber::VARCHAR, l_linenumber::DOUBLE),
    ('l_quantity', l_quantity::VARCHAR, l_quantity::DOUBLE),
    ('l_extendedprice', l_extendedprice::VARCHAR, l_extendedprice::DOUBLE),
    ('l_discount', l_discount::VARCHAR, l_discount::DOUBLE),
    ('l_tax', l_tax::VARCHAR, l_tax::DOUBLE),
    ('l_returnflag', l_returnflag::VARCHAR, NULL),
    ('l_linestatus', l_linestatus::VARCHAR, NULL),
    ('l_shipdate', l_shipdate::VARCHAR, epoch(l_shipdate))
  ) AS cell(column_name, item, v)
), commonest AS (
  SELECT column_name, item AS top_value, count(*) AS n
  FROM cells WHERE NOT is_numeric AND item IS NOT NULL
  GROUP BY column_name, item, v
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v, item) = 1
), figures AS (
  SELECT column_name, is_numeric, count(*) AS n_rows, count(*) - count(item) AS n_null,
    count(DISTINCT item) AS n_unique, avg(v) FILTER (is_numeric) AS mean,
    stddev_samp(v) FILTER (is_numeric) AS std,
    quantile_cont(v, [0.05, 0.25, 0.5, 0.75, 0.95]) FILTER (is_numeric) AS q
  FROM cells GROUP BY ALL
)
SELECT column_name, if(is_numeric, 'numeric', 'categorical') AS role, n_null, n_unique, mean, std,
  q[1] AS p05, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p95, top_value, n / n_rows AS top_freq
FROM figures LEFT JOIN commonest USING (column_name)
