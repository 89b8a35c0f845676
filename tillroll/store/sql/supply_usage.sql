SELECT CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, st.id AS location_id, s.id AS supply_id,
       COUNT(*) AS units_used, CAST(SUM(s.cost) AS DECIMAL(38,0)) * 0.01 AS supply_cost
FROM (SELECT DISTINCT * FROM raw_items) i
JOIN (SELECT DISTINCT * FROM raw_orders) o ON o.id = i.order_id
JOIN raw_supplies s ON s.sku = i.sku
LEFT JOIN raw_stores st ON st.id = o.store_id
GROUP BY ALL
