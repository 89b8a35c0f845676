-- Staged store tables and the order_items, orders and customers models, as DuckDB CTEs.
stg_orders AS (
  SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
         subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
         CAST(CAST(subtotal AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS subtotal,
         CAST(CAST(tax_paid AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS tax_paid,
         CAST(CAST(order_total AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS order_total,
         CAST(CAST(ordered_at AS DATE) AS TIMESTAMP) AS ordered_at
  FROM raw_orders
),
stg_products AS (
  SELECT sku AS product_id, name AS product_name, type AS product_type, description AS product_description,
         CAST(CAST(price AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS product_price,
         coalesce(type = 'toastie', false) AS is_food_item,
         coalesce(type = 'beverage', false) AS is_drink_item
  FROM raw_products
),
stg_supplies AS (
  SELECT sku AS product_id, CAST(CAST(cost AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS supply_cost
  FROM raw_supplies
),
stg_locations AS (
  SELECT id AS location_id, name AS location_name, tax_rate,
         CAST(CAST(opened_at AS DATE) AS TIMESTAMP) AS opened_date
  FROM raw_stores
),
order_items_m AS (
  SELECT i.order_item_id, i.order_id, i.product_id, o.ordered_at, p.product_name, p.product_price,
         p.is_food_item, p.is_drink_item, s.supply_cost
  FROM (SELECT DISTINCT id AS order_item_id, order_id, sku AS product_id FROM raw_items) i
  LEFT JOIN (SELECT DISTINCT order_id, ordered_at FROM stg_orders) o ON o.order_id = i.order_id
  LEFT JOIN stg_products p ON p.product_id = i.product_id
  LEFT JOIN (SELECT product_id, SUM(supply_cost) AS supply_cost FROM stg_supplies GROUP BY product_id) s
         ON s.product_id = i.product_id
),
orders_m AS (
  SELECT o.*, a.order_cost, a.order_items_subtotal, a.count_food_items, a.count_drink_items,
         a.count_order_items, a.count_food_items > 0 AS is_food_order, a.count_drink_items > 0 AS is_drink_order,
         CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.ordered_at, o.order_id) AS INTEGER)
           AS customer_order_number
  FROM (SELECT DISTINCT * FROM stg_orders) o
  LEFT JOIN (
    SELECT order_id, SUM(supply_cost) AS order_cost, SUM(product_price) AS order_items_subtotal,
           COUNT(*) FILTER (WHERE is_food_item) AS count_food_items,
           COUNT(*) FILTER (WHERE is_drink_item) AS count_drink_items,
           COUNT(*) AS count_order_items
    FROM order_items_m GROUP BY order_id
  ) a ON a.order_id = o.order_id
),
customers_m AS (
  SELECT c.id AS customer_id, c.name AS customer_name, a.count_lifetime_orders, a.first_ordered_at,
         a.last_ordered_at, a.lifetime_spend_pretax, a.lifetime_tax_paid, a.lifetime_spend,
         CASE WHEN a.count_lifetime_orders > 1 THEN 'returning' ELSE 'new' END AS customer_type
  FROM raw_customers c
  LEFT JOIN (
    SELECT customer_id, COUNT(*) AS count_lifetime_orders, MIN(ordered_at) AS first_ordered_at,
           MAX(ordered_at) AS last_ordered_at, SUM(subtotal) AS lifetime_spend_pretax,
           SUM(tax_paid) AS lifetime_tax_paid, SUM(order_total) AS lifetime_spend
    FROM orders_m WHERE customer_id IS NOT NULL GROUP BY customer_id
  ) a ON a.customer_id = c.id
)
