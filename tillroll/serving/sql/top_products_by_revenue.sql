WITH {store.store_models},
p AS (
  SELECT product_id, MAX(product_name) AS product_name, COUNT(*) AS units_sold, ROUND(SUM(product_price), 2) AS revenue,
         CAST(ROUND((SUM(product_price) - SUM(supply_cost)) / NULLIF(SUM(product_price), 0), 4) AS DOUBLE) AS margin_pct
  FROM order_items_m GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, product_name, units_sold, revenue, margin_pct
FROM p WHERE revenue IS NOT NULL
ORDER BY revenue DESC, product_id ASC NULLS LAST LIMIT 20
