WITH {store_models}
SELECT * FROM orders_m
