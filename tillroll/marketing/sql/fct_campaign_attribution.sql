WITH co AS (
  SELECT id AS checkout_id, nullif(customer_id, '') AS customer_id, started_at FROM raw_checkouts WHERE status = 'completed'
),
cl AS (
  SELECT id AS marketing_event_id, customer_id, campaign_id, channel, occurred_at
  FROM raw_marketing_events WHERE event_type IN ('click', 'clicked')
),
pairs AS (
  SELECT co.checkout_id, co.customer_id, cl.campaign_id, cl.channel, cl.occurred_at AS touch_at,
         co.started_at AS checkout_started_at,
         row_number() OVER (PARTITION BY co.checkout_id ORDER BY cl.occurred_at DESC, cl.marketing_event_id ASC) AS rn
  FROM co JOIN cl ON cl.customer_id = co.customer_id
   AND cl.occurred_at >= co.started_at - INTERVAL 7 DAY AND cl.occurred_at <= co.started_at
)
SELECT checkout_id, customer_id, campaign_id, channel, touch_at, checkout_started_at,
       CAST(trunc((epoch_us(checkout_started_at) - epoch_us(touch_at)) / 3600000000.0) AS BIGINT)
         AS hours_between_touch_and_checkout
FROM pairs WHERE rn = 1
