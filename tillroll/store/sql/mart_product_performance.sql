WITH {store_models}
SELECT product_id, MAX(product_name) AS product_name, COUNT(DISTINCT order_id) AS order_count,
       COUNT(*) AS units_sold, ROUND(SUM(product_price), 2) AS revenue,
       ROUND(SUM(supply_cost), 2) AS total_supply_cost,
       CAST(ROUND((SUM(product_price) - SUM(supply_cost)) / NULLIF(SUM(product_price), 0), 4) AS DOUBLE) AS margin_pct
FROM order_items_m GROUP BY product_id
