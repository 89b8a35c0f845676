WITH c AS (
  SELECT 'check_not_null_order_customer' AS check_name, 'error' AS severity,
         (SELECT COUNT(*) FROM raw_orders WHERE customer IS NULL) AS failures
  UNION ALL SELECT 'check_unique_web_event_id', 'error',
         (SELECT COUNT(*) FROM (SELECT id FROM raw_web_events WHERE id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'check_relationships_item_order', 'warn',
         (SELECT COUNT(*) FROM raw_items i WHERE i.order_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = i.order_id))
  UNION ALL SELECT 'check_accepted_values_web_event_type', 'error',
         (SELECT COUNT(*) FROM raw_web_events WHERE event_type IS NOT NULL
            AND event_type NOT IN ('page_view', 'product_view', 'search', 'add_to_cart'))
  UNION ALL SELECT 'check_expression_order_total', 'error',
         (SELECT COUNT(*) FROM raw_orders WHERE order_total <> subtotal + tax_paid)
  UNION ALL SELECT 'check_unique_combination_account_version', 'error',
         (SELECT COUNT(*) FROM (SELECT id, TRY_CAST(updated_at AS TIMESTAMP) u FROM raw_customer_accounts
            WHERE id IS NOT NULL AND TRY_CAST(updated_at AS TIMESTAMP) IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'check_range_store_tax_rate', 'error',
         (SELECT COUNT(*) FROM raw_stores WHERE tax_rate IS NOT NULL AND (tax_rate < 0 OR tax_rate > 0.15))
)
SELECT check_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM c
