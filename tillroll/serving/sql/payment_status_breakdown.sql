SELECT 'status' AS dimension, status AS value, COUNT(*) AS attempts FROM raw_payment_attempts
WHERE status IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'decline_reason', nullif(decline_reason, ''), COUNT(*) FROM raw_payment_attempts
WHERE nullif(decline_reason, '') IS NOT NULL GROUP BY 2
