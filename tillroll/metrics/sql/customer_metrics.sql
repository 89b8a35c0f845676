WITH {store.store_models}
SELECT customer_type, COUNT(DISTINCT customer_id) AS customers, SUM(count_lifetime_orders) AS count_lifetime_orders,
       SUM(lifetime_spend_pretax) AS lifetime_spend_pretax, SUM(lifetime_spend) AS lifetime_spend
FROM customers_m GROUP BY 1
