WITH {store.store_models}
SELECT customer_type,
       CAST(SUM(lifetime_spend_pretax) AS DOUBLE) / NULLIF(CAST(SUM(count_lifetime_orders) AS DOUBLE), 0) AS average_order_value
FROM customers_m GROUP BY 1
