WITH {store.store_models},
r AS (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time, SUM(product_price) AS revenue
      FROM order_items_m WHERE ordered_at IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time, SUM(order_cost) AS cost
      FROM orders_m GROUP BY 1)
SELECT coalesce(r.metric_time, c.metric_time) AS metric_time, r.revenue - c.cost AS order_gross_profit
FROM r FULL JOIN c ON r.metric_time = c.metric_time
