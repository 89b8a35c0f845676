WITH s AS (
  SELECT 'raw_customer_accounts' AS source_name, MAX(TRY_CAST(updated_at AS TIMESTAMP)) AS max_loaded_at FROM raw_customer_accounts
  UNION ALL SELECT 'raw_orders', MAX(ordered_at) FROM raw_orders
  UNION ALL SELECT 'raw_stores', MAX(opened_at) FROM raw_stores
  UNION ALL SELECT 'raw_sessions', MAX(started_at) FROM raw_sessions
  UNION ALL SELECT 'raw_web_events', MAX(occurred_at) FROM raw_web_events
  UNION ALL SELECT 'raw_checkouts', MAX(started_at) FROM raw_checkouts
)
SELECT source_name, max_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max_loaded_at)) / 1000000.0) AS BIGINT) AS age_seconds
FROM s
