"""Building blocks of the reference SQL (DuckDB dialect) kept beside the jobs.

Each job's SQL reads the raw tables registered as views under their own names
and states what the job returns; tests run both and compare.
"""

# Deduplicated orders with a strictly parsed order date ``day``.
ORDERS_CTE = """
o AS (SELECT DISTINCT * FROM food_orders),
od AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day
  FROM o)
"""

# Deduplicated lines, deliveries and events.
LINES_CTE = "l AS (SELECT DISTINCT * FROM order_lines)"
DELIVERIES_CTE = """
d AS (SELECT DISTINCT * FROM deliveries),
dm AS (SELECT *, date_diff('microsecond', pickup_time, delivery_time) / 60000000.0 AS minutes,
              lower(trim(status)) AS skey FROM d)
"""

# The delivery of each order: its row with the largest delivery_id.
LAST_DELIVERY_CTE = """
ld AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY delivery_id DESC) AS rn
                      FROM (SELECT DISTINCT * FROM deliveries)) WHERE rn = 1)
"""

BAND_SQL = """CASE WHEN minutes <= 30 THEN 'On Time' WHEN minutes <= 45 THEN 'Slightly Delayed'
                   WHEN minutes <= 60 THEN 'Delayed' ELSE 'Over Delayed' END"""
