SELECT id AS order_id, CAST(CAST(ordered_at AS DATE) AS TIMESTAMP) AS ordered_at FROM raw_orders WHERE customer IS NULL
