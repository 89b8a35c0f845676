WITH {store.store_models}
SELECT order_id, ordered_at, order_total, count_order_items FROM orders_m
WHERE customer_id = 'b302c9ea-ed24-4a88-abe4-c7433276a87e'
ORDER BY ordered_at DESC, order_id ASC LIMIT 50
