WITH {store.store_models}
SELECT CAST(ordered_at AS DATE) AS metric_time, SUM(product_price) AS revenue,
       coalesce(SUM(product_price) FILTER (WHERE is_food_item), 0) AS food_revenue,
       coalesce(SUM(product_price) FILTER (WHERE is_drink_item), 0) AS drink_revenue,
       median(CAST(product_price AS DOUBLE)) AS median_revenue
FROM order_items_m WHERE ordered_at IS NOT NULL GROUP BY 1
