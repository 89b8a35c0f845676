SELECT md5(coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(CAST(sku AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS supply_uuid,
       id AS supply_id, sku AS product_id, name AS supply_name,
       CAST(CAST(cost AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS supply_cost, perishable AS is_perishable_supply
FROM raw_supplies
