WITH {store.store_models}, {customers.segments}
SELECT COUNT(*) AS total_customers, COUNT(*) FILTER (WHERE segment = 'New') AS new_customers,
       CAST(COUNT(*) FILTER (WHERE frequency > 1) AS DOUBLE) / COUNT(*) AS repeat_purchase_rate,
       CAST(AVG(monetary) AS DOUBLE) AS avg_lifetime_value
FROM seg
