WITH {store.store_models},
m AS (
  SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time, SUM(product_price) AS revenue,
         coalesce(SUM(product_price) FILTER (WHERE is_food_item), 0) AS food_revenue,
         coalesce(SUM(product_price) FILTER (WHERE is_drink_item), 0) AS drink_revenue
  FROM order_items_m WHERE ordered_at IS NOT NULL GROUP BY 1
)
SELECT metric_time, CAST(food_revenue AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS food_revenue_pct,
       CAST(drink_revenue AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS drink_revenue_pct
FROM m
