-- Date dimension built from the sales dates at 2026-06-01.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS report_date, coalesce(bool_or(h), false) AS is_holiday,
       TIMESTAMP '2026-06-01 00:00:00' AS insert_date, TIMESTAMP '2026-06-01 00:00:00' AS update_date
FROM (SELECT CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS d,
             CASE WHEN lower(is_holiday) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                  WHEN lower(is_holiday) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS h
      FROM dept_sales_raw)
WHERE d IS NOT NULL GROUP BY d
