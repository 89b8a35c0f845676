SELECT id AS location_id, name AS location_name, tax_rate, CAST(CAST(opened_at AS DATE) AS TIMESTAMP) AS opened_date
FROM raw_stores
