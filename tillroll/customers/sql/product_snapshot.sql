SELECT sku AS product_id, name AS product_name, type AS product_type, description AS product_description,
       CAST(CAST(price AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS product_price,
       coalesce(type = 'toastie', false) AS is_food_item, coalesce(type = 'beverage', false) AS is_drink_item,
       TIMESTAMP '2025-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM raw_products
