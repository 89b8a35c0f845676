-- Customers with recency, frequency and spend, exact discrete quartile thresholds and segment.
r AS (
  SELECT customer_id, customer_name, count_lifetime_orders AS frequency, lifetime_spend AS monetary,
         CAST(DATE '2026-01-01' - CAST(last_ordered_at AS DATE) AS INTEGER) AS recency_days
  FROM customers_m
),
fv AS (SELECT frequency AS v, row_number() OVER (ORDER BY frequency) AS rn, COUNT(*) OVER () AS n
       FROM r WHERE frequency IS NOT NULL),
mv AS (SELECT monetary AS v, row_number() OVER (ORDER BY monetary) AS rn, COUNT(*) OVER () AS n
       FROM r WHERE monetary IS NOT NULL),
th AS (
  SELECT (SELECT MIN(v) FROM fv WHERE rn >= ceil(n * 0.5)) AS p50_f,
         (SELECT MIN(v) FROM fv WHERE rn >= ceil(n * 0.75)) AS p75_f,
         (SELECT MIN(v) FROM mv WHERE rn >= ceil(n * 0.75)) AS p75_m
),
seg AS (
  SELECT r.*,
         CASE WHEN recency_days > 180 THEN 'Churned'
              WHEN recency_days > 90 THEN 'At Risk'
              WHEN frequency = 1 AND recency_days <= 30 THEN 'New'
              WHEN frequency >= p75_f AND monetary >= p75_m AND recency_days <= 60 THEN 'Champions'
              WHEN frequency >= p50_f AND recency_days <= 90 THEN 'Loyal'
              WHEN monetary >= p75_m THEN 'High Value'
              ELSE 'Occasional' END AS segment
  FROM r, th
)
