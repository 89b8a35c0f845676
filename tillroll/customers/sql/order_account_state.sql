WITH v AS (
  SELECT DISTINCT id AS account_id, nullif(customer_id, '') AS customer_id, account_status, account_type,
         TRY_CAST(updated_at AS TIMESTAMP) AS valid_from
  FROM raw_customer_accounts WHERE TRY_CAST(updated_at AS TIMESTAMP) IS NOT NULL
),
h AS (SELECT *, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to FROM v),
d AS (SELECT h.* FROM h JOIN raw_customers c ON c.id = h.customer_id),
m AS (
  SELECT o.id AS order_id, o.customer AS customer_id, o.ordered_at, d.account_id, d.account_type, d.account_status
  FROM (SELECT DISTINCT * FROM raw_orders) o LEFT JOIN d
    ON d.customer_id = o.customer AND d.valid_from <= o.ordered_at AND (o.ordered_at < d.valid_to OR d.valid_to IS NULL)
)
SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY account_id) = 1
