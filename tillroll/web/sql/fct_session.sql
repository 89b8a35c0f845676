WITH ev AS (SELECT DISTINCT id, session_id, event_type FROM raw_web_events),
f AS (SELECT session_id, COUNT(*) AS event_count, bool_or(event_type = 'product_view') AS pv,
             bool_or(event_type = 'search') AS se, bool_or(event_type = 'add_to_cart') AS ac
      FROM ev GROUP BY 1)
SELECT s.id AS session_id, nullif(s.customer_id, '') AS customer_id, nullif(s.device_id, '') AS device_id,
       s.started_at, s.ended_at,
       CAST(trunc((epoch_us(s.ended_at) - epoch_us(s.started_at)) / 1000000.0) AS BIGINT) AS duration_seconds,
       s.landing_page, s.referrer_source, s.is_authenticated,
       coalesce(f.pv, false) AS has_product_view, coalesce(f.se, false) AS has_search,
       coalesce(f.ac, false) AS has_add_to_cart, coalesce(f.event_count, 0) AS event_count
FROM raw_sessions s LEFT JOIN f ON f.session_id = s.id
