SELECT CAST(AVG(tax_rate) AS DOUBLE) AS average_tax_rate FROM raw_stores
