SELECT i.id AS order_item_id, i.order_id FROM raw_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = i.order_id)
