SELECT id AS location_id, tax_rate FROM raw_stores WHERE tax_rate IS NOT NULL AND (tax_rate < 0 OR tax_rate > 0.15)
