-- Days from 2023-01-01 to a week past 2026-06-01 (excluded).
SELECT CAST(d AS DATE) AS date_day
FROM range(DATE '2023-01-01', DATE '2026-06-08', INTERVAL 1 DAY) AS t(d)
