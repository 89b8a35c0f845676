WITH c AS (
  SELECT DISTINCT * FROM raw_order_status_history WHERE order_id IN (SELECT id FROM raw_orders)
),
n AS (
  SELECT *, lead(occurred_at) OVER (
    PARTITION BY order_id
    ORDER BY occurred_at, coalesce(list_position(['placed', 'processing', 'fulfilled', 'delivered', 'cancelled'], status), 6), id
  ) AS next_at FROM c
)
SELECT order_id, status, COUNT(*) AS status_change_count, MAX(occurred_at) AS last_entered_at,
       SUM(epoch_us(next_at) - epoch_us(occurred_at)) // 1000000 AS seconds_in_status, bool_or(next_at IS NULL) AS is_current
FROM n GROUP BY ALL
