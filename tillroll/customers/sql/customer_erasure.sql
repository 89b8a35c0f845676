WITH account AS (
    SELECT id, arg_max(coalesce(account_status = 'closed', false), coalesce(try_cast(updated_at AS TIMESTAMP), TIMESTAMP '0001-01-01')) AS closed
    FROM raw_customer_accounts GROUP BY id
),
erased AS (
    SELECT o.customer_id FROM (SELECT DISTINCT id, customer_id FROM raw_customer_accounts WHERE customer_id <> '') o JOIN account USING (id)
    GROUP BY o.customer_id HAVING bool_and(closed)
),
gone AS (SELECT id FROM raw_sessions WHERE customer_id IN (FROM erased))
SELECT 'raw_customers' AS table_name, count(*) AS rows_before, count(*) FILTER (id IN (FROM erased)) AS rows_removed, 0 AS rows_cleared FROM raw_customers
UNION ALL SELECT 'raw_customer_accounts', count(*), count(*) FILTER (customer_id IN (FROM erased)), 0 FROM raw_customer_accounts
UNION ALL SELECT 'raw_marketing_events', count(*), count(*) FILTER (customer_id IN (FROM erased)), 0 FROM raw_marketing_events
UNION ALL SELECT 'raw_sessions', count(*), count(*) FILTER (customer_id IN (FROM erased)), 0 FROM raw_sessions
UNION ALL SELECT 'raw_web_events', count(*), count(*) FILTER (session_id IN (FROM gone)), 0 FROM raw_web_events
UNION ALL SELECT 'raw_orders', count(*), 0, count(*) FILTER (customer IN (FROM erased)) FROM raw_orders
UNION ALL SELECT 'raw_checkouts', count(*), 0, count(*) FILTER (customer_id IN (FROM erased)) FROM raw_checkouts
