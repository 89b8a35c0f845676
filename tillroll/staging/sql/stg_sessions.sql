SELECT id AS session_id, nullif(customer_id, '') AS customer_id, nullif(device_id, '') AS device_id,
       started_at, ended_at, landing_page, referrer_source, is_authenticated
FROM raw_sessions
