WITH {store.store_models}
SELECT customer_id, count_lifetime_orders, lifetime_spend_pretax,
       CAST(lifetime_spend_pretax AS DOUBLE) / NULLIF(CAST(count_lifetime_orders AS DOUBLE), 0) AS average_order_value
FROM customers_m
