WITH {store.store_models}, {segments}
SELECT customer_id, customer_name, frequency, monetary, recency_days, segment FROM seg
