WITH {store.store_models}
SELECT l.location_name, p.product_type, SUM(i.product_price) AS revenue, COUNT(*) AS units
FROM order_items_m i
LEFT JOIN (SELECT DISTINCT order_id, location_id FROM stg_orders) o ON o.order_id = i.order_id
LEFT JOIN stg_locations l ON l.location_id = o.location_id
LEFT JOIN stg_products p ON p.product_id = i.product_id
GROUP BY 1, 2
