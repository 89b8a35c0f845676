WITH r AS (
  SELECT 'raw_orders' AS source_name, id, CAST(ordered_at AS DATE) AS day FROM raw_orders
  UNION SELECT 'raw_sessions', id, CAST(started_at AS DATE) FROM raw_sessions
  UNION SELECT 'raw_web_events', id, CAST(occurred_at AS DATE) FROM raw_web_events
  UNION SELECT 'raw_checkouts', id, CAST(started_at AS DATE) FROM raw_checkouts
  UNION SELECT 'raw_payment_attempts', id, CAST(attempted_at AS DATE) FROM raw_payment_attempts
  UNION SELECT 'raw_marketing_events', id, CAST(occurred_at AS DATE) FROM raw_marketing_events
),
g AS (
  SELECT source_name, CAST(day AS DATE) AS day
  FROM (SELECT DISTINCT source_name FROM r), range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(day)
),
n AS (SELECT source_name, day, COUNT(id) AS row_count FROM g LEFT JOIN r USING (source_name, day) GROUP BY ALL),
u AS (
  SELECT *, AVG(row_count) OVER w AS mean, stddev_samp(row_count) OVER w AS deviation, COUNT(*) OVER w AS days,
         MIN(row_count) OVER w AS low, MAX(row_count) OVER w AS high
  FROM n WINDOW w AS (PARTITION BY source_name ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT source_name, day, row_count, CASE WHEN days = 14 THEN mean END AS usual_count,
       CASE WHEN days = 14 THEN CASE WHEN low = high THEN row_count <> low ELSE abs(row_count - mean) > 3 * deviation END END AS is_anomaly
FROM u
