WITH {store_models}
SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, c.customer_type, COUNT(DISTINCT o.order_id) AS order_count,
       SUM(o.order_total) AS revenue
FROM orders_m o LEFT JOIN customers_m c ON c.customer_id = o.customer_id
GROUP BY ALL
