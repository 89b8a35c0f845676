SELECT id AS checkout_id, cart_id, nullif(customer_id, '') AS customer_id, status, shipping_method, shipping_line1,
       shipping_city, shipping_region, shipping_postal_code, shipping_country_code, shipping_cost_cents,
       CAST(CAST(shipping_cost_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS shipping_cost,
       started_at, completed_at
FROM raw_checkouts
