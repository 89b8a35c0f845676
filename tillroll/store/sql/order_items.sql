WITH {store_models}
SELECT * FROM order_items_m
