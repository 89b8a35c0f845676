WITH f AS (
  SELECT a.*, nullif(regexp_replace(trim(regexp_replace(lower(decline_reason), '[\x09-\x0D\x85\pZ]+', ' ', 'g'), ' '), ' ', '_', 'g'), '') AS reason,
         (SELECT MIN(b.attempted_at) FROM raw_payment_attempts b
          WHERE b.checkout_id = a.checkout_id AND b.status = 'captured' AND b.attempted_at > a.attempted_at) AS captured_at
  FROM raw_payment_attempts a WHERE status IN ('declined', 'error')
)
SELECT status, reason AS decline_reason, COUNT(*) AS failed_count, COUNT(captured_at) AS recovered_count,
       COUNT(captured_at) / CAST(COUNT(*) AS DOUBLE) AS recovery_rate,
       AVG(epoch_us(captured_at) - epoch_us(attempted_at)) / 1000000 AS avg_seconds_to_capture
FROM f GROUP BY ALL
