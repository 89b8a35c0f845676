WITH v AS (
  SELECT DISTINCT id AS account_id, nullif(customer_id, '') AS customer_id, email AS account_email, account_status,
         account_type, TRY_CAST(created_at AS TIMESTAMP) AS created_at, TRY_CAST(updated_at AS TIMESTAMP) AS updated_at
  FROM raw_customer_accounts WHERE TRY_CAST(updated_at AS TIMESTAMP) IS NOT NULL
)
SELECT *, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY account_id ORDER BY updated_at) AS valid_to
FROM v
