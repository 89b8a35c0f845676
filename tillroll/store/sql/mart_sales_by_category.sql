WITH {store_models}
SELECT CASE WHEN is_food_order AND is_drink_order THEN 'food_and_drink'
            WHEN is_food_order THEN 'food_only'
            WHEN is_drink_order THEN 'drink_only' ELSE 'other' END AS category,
       COUNT(DISTINCT order_id) AS order_count, ROUND(SUM(order_total), 2) AS revenue
FROM orders_m GROUP BY 1
