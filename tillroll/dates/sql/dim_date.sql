WITH s AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2000-01-01', DATE '2030-01-01', INTERVAL 1 DAY))
SELECT md5(strftime(d, '%Y-%m-%d')) AS date_id, d AS date_day, CAST(year(d) AS INTEGER) AS year_number,
       CAST(quarter(d) AS INTEGER) AS quarter_number, CAST(month(d) AS INTEGER) AS month_number,
       monthname(d) AS month_name, CAST(strftime(d, '%U') AS INTEGER) AS week_number,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week_number, dayname(d) AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM s
