WITH v AS (
  SELECT DISTINCT id AS account_id, nullif(customer_id, '') AS customer_id, email AS account_email, account_status,
         account_type, TRY_CAST(updated_at AS TIMESTAMP) AS updated_at
  FROM raw_customer_accounts WHERE TRY_CAST(updated_at AS TIMESTAMP) IS NOT NULL
),
h AS (SELECT *, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY account_id ORDER BY updated_at) AS valid_to FROM v)
SELECT h.account_id, h.customer_id, c.name AS customer_name, h.account_email, h.account_status, h.account_type,
       h.valid_from, h.valid_to, h.valid_to IS NULL AS is_current
FROM h JOIN raw_customers c ON c.id = h.customer_id
