SELECT id AS account_id, nullif(customer_id, '') AS customer_id, email AS account_email, account_status, account_type,
       TRY_CAST(created_at AS TIMESTAMP) AS created_at, TRY_CAST(updated_at AS TIMESTAMP) AS updated_at
FROM raw_customer_accounts
