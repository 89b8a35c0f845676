WITH {store_models}
SELECT l.location_id, l.location_name, COUNT(DISTINCT o.order_id) AS order_count,
       ROUND(SUM(o.order_total), 2) AS revenue,
       ROUND(SUM(o.order_total) / COUNT(DISTINCT o.order_id), 2) AS avg_order_value
FROM orders_m o LEFT JOIN stg_locations l ON l.location_id = o.location_id
GROUP BY 1, 2
