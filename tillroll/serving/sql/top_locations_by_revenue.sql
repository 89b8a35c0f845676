WITH {store.store_models},
l AS (
  SELECT s.location_id, s.location_name, COUNT(DISTINCT o.order_id) AS order_count, ROUND(SUM(o.order_total), 2) AS revenue
  FROM orders_m o LEFT JOIN stg_locations s ON s.location_id = o.location_id GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, location_id ASC NULLS LAST) AS INTEGER) AS rank,
       location_id, location_name, order_count, revenue
FROM l ORDER BY revenue DESC NULLS LAST, location_id ASC NULLS LAST LIMIT 10
