SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
       subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
       CAST(CAST(subtotal AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS subtotal,
       CAST(CAST(tax_paid AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS tax_paid,
       CAST(CAST(order_total AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS order_total,
       CAST(CAST(ordered_at AS DATE) AS TIMESTAMP) AS ordered_at
FROM raw_orders
