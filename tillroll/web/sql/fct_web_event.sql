WITH ev AS (SELECT DISTINCT * FROM raw_web_events)
SELECT e.id AS event_id, e.session_id, nullif(s.customer_id, '') AS customer_id, nullif(e.product_sku, '') AS product_id,
       e.event_type, e.page_url, nullif(e.search_query, '') AS search_query, e.occurred_at,
       CAST(e.occurred_at AS DATE) AS event_date, s.is_authenticated
FROM ev e LEFT JOIN raw_sessions s ON s.id = e.session_id
