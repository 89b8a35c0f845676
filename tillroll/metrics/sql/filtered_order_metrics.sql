WITH {store.store_models}
SELECT CAST(ordered_at AS DATE) AS metric_time,
       COUNT(*) FILTER (WHERE customer_order_number = 1) AS new_customer_orders,
       COUNT(*) FILTER (WHERE order_total >= 20) AS large_orders,
       COUNT(*) FILTER (WHERE is_food_order) AS food_orders,
       COUNT(*) FILTER (WHERE is_drink_order) AS drink_orders
FROM orders_m GROUP BY 1
