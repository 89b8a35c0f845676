SELECT id AS event_id, event_type FROM raw_web_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('page_view', 'product_view', 'search', 'add_to_cart')
