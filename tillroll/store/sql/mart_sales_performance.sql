WITH {store_models},
m AS (
  SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, COUNT(DISTINCT order_id) AS order_count,
         COUNT(DISTINCT customer_id) AS customer_count, ROUND(SUM(order_total), 2) AS revenue,
         ROUND(SUM(order_cost), 2) AS total_supply_cost
  FROM orders_m GROUP BY 1
)
SELECT month, order_count, customer_count, revenue,
       ROUND(revenue / order_count, 2) AS avg_order_value, total_supply_cost,
       CAST(ROUND((revenue - total_supply_cost) / NULLIF(revenue, 0), 4) AS DOUBLE) AS gross_margin_pct
FROM m
