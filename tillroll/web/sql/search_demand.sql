WITH e AS (SELECT DISTINCT * FROM raw_web_events),
s AS (
  SELECT session_id, occurred_at, trim(regexp_replace(lower(search_query), '[\x09-\x0D\x85\pZ]+', ' ', 'g'), ' ') AS search_term
  FROM e WHERE event_type = 'search'
),
f AS (
  SELECT search_term, session_id, COUNT(*) AS n, MIN(occurred_at) AS first_search
  FROM s WHERE search_term <> '' GROUP BY ALL
)
SELECT search_term, SUM(n) AS search_count, COUNT(*) AS session_count,
       COUNT(*) FILTER (EXISTS (
         SELECT 1 FROM e WHERE e.session_id = f.session_id AND event_type = 'add_to_cart' AND occurred_at > first_search
       )) AS cart_session_count,
       ROUND(CAST(cart_session_count AS DECIMAL(18,10)) / session_count, 4) AS cart_rate
FROM f GROUP BY search_term
