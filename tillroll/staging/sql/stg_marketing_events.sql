SELECT id AS marketing_event_id, campaign_id, customer_id, channel, event_type, occurred_at FROM raw_marketing_events
