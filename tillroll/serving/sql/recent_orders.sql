WITH {store.store_models},
top AS (SELECT * FROM orders_m ORDER BY ordered_at DESC, order_id ASC LIMIT 500)
SELECT order_id, customer_id, location_id, ordered_at, order_total, count_order_items, is_food_order,
       is_drink_order, customer_order_number
FROM top WHERE regexp_matches(order_id, '^[0-7]', 'i')
