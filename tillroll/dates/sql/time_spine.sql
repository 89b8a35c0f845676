SELECT CAST(range AS DATE) AS date_day FROM range(DATE '2000-01-01', DATE '2030-01-01', INTERVAL 1 DAY)
