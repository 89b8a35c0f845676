WITH b AS (
  SELECT DISTINCT order_id, sku FROM raw_items
  WHERE order_id IN (SELECT id FROM raw_orders) AND sku IN (SELECT sku FROM raw_products)
),
n AS (SELECT sku, COUNT(*) AS n FROM b GROUP BY sku),
p AS (
  SELECT a.sku AS product_a, b.sku AS product_b, COUNT(*) AS order_count
  FROM b a JOIN b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY ALL
)
SELECT product_a, product_b, order_count, order_count / CAST(x.n AS DOUBLE) AS confidence_a_to_b,
       order_count / CAST(y.n AS DOUBLE) AS confidence_b_to_a,
       CAST(order_count AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN n x ON x.sku = product_a JOIN n y ON y.sku = product_b
