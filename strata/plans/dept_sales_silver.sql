-- Typed weekly sales lines stamped 2026-06-01.
SELECT CAST(store_id AS BIGINT) AS store_id, CAST(department_id AS BIGINT) AS department_id,
       CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date,
       CAST(CASE WHEN regexp_full_match(weekly_sales, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(weekly_sales AS DECIMAL(38,10))) END AS DECIMAL(18,2)) AS weekly_sales,
       CASE WHEN lower(is_holiday) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
            WHEN lower(is_holiday) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_holiday,
       source_file_name, source_file_row_number,
       TIMESTAMP '2026-06-01 00:00:00' AS insert_dts, TIMESTAMP '2026-06-01 00:00:00' AS update_dts
FROM dept_sales_raw
