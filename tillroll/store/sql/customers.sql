WITH {store_models}
SELECT * FROM customers_m
