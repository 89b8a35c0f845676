WITH {store.store_models}, {customers.segments}
SELECT segment, COUNT(*) AS customers FROM seg GROUP BY 1
