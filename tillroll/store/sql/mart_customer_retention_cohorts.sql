WITH {store_models},
cm AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', ordered_at) AS DATE) AS order_month
  FROM orders_m WHERE customer_id IS NOT NULL
),
co AS (SELECT customer_id, MIN(order_month) AS cohort_month FROM cm GROUP BY 1),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM co GROUP BY 1),
cells AS (
  SELECT co.cohort_month,
         CAST((year(cm.order_month) - year(co.cohort_month)) * 12 + month(cm.order_month) - month(co.cohort_month) AS INTEGER) AS month_index,
         COUNT(DISTINCT cm.customer_id) AS retained_customers
  FROM cm JOIN co USING (customer_id) GROUP BY 1, 2
)
SELECT cells.cohort_month, month_index, retained_customers, cohort_size,
       CAST(ROUND(CAST(retained_customers AS DECIMAL(20,0)) / cohort_size, 4) AS DOUBLE) AS retention_rate
FROM cells JOIN sz USING (cohort_month)
