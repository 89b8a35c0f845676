SELECT id AS payment_attempt_id, checkout_id, nullif(payment_method_id, '') AS payment_method_id, status,
       nullif(decline_reason, '') AS decline_reason, amount_cents,
       CAST(CAST(amount_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS amount, attempted_at
FROM raw_payment_attempts
