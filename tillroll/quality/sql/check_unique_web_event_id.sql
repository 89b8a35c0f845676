SELECT id AS event_id, COUNT(*) AS n_records FROM raw_web_events WHERE id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
