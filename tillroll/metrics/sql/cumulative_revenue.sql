WITH {store.store_models},
d AS (SELECT CAST(ordered_at AS DATE) AS metric_time, SUM(product_price) AS revenue
      FROM order_items_m WHERE ordered_at IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(range AS DATE) AS metric_time
         FROM range((SELECT MIN(metric_time) FROM d), (SELECT MAX(metric_time) FROM d) + INTERVAL 1 DAY, INTERVAL 1 DAY))
SELECT days.metric_time,
       coalesce(SUM(d.revenue) OVER (ORDER BY days.metric_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
         AS cumulative_revenue
FROM days LEFT JOIN d ON d.metric_time = days.metric_time
