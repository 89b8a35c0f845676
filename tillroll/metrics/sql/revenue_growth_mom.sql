WITH {store.store_models},
m AS (
  SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time, SUM(product_price) AS revenue
  FROM order_items_m WHERE ordered_at IS NOT NULL GROUP BY 1
)
SELECT a.metric_time,
       CAST((a.revenue - b.revenue) * 100 AS DOUBLE) / NULLIF(CAST(b.revenue AS DOUBLE), 0) AS revenue_growth_mom
FROM m a LEFT JOIN m b ON b.metric_time = CAST(a.metric_time - INTERVAL 1 MONTH AS DATE)
