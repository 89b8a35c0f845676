SELECT id AS event_id, session_id, nullif(product_sku, '') AS product_id, event_type, page_url,
       nullif(search_query, '') AS search_query, occurred_at
FROM raw_web_events
