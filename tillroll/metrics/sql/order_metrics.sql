WITH {store.store_models}
SELECT CAST(ordered_at AS DATE) AS metric_time, SUM(order_total) AS order_total, COUNT(*) AS orders,
       SUM(tax_paid) AS tax_paid, SUM(order_cost) AS order_cost
FROM orders_m GROUP BY 1
