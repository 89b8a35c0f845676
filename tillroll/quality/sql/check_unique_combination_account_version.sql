SELECT id AS account_id, TRY_CAST(updated_at AS TIMESTAMP) AS updated_at, COUNT(*) AS n_records
FROM raw_customer_accounts WHERE id IS NOT NULL AND TRY_CAST(updated_at AS TIMESTAMP) IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) > 1
