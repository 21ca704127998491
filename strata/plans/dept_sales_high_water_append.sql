-- Target after one high-water append run per load time, in order.
WITH s AS (
  SELECT CAST(store_id AS BIGINT) AS store_id, CAST(department_id AS BIGINT) AS department_id,
         CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date,
         CAST(CASE WHEN regexp_full_match(weekly_sales, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(weekly_sales AS DECIMAL(38,10))) END AS DECIMAL(18,2)) AS weekly_sales,
         CASE WHEN lower(is_holiday) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
              WHEN lower(is_holiday) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_holiday,
         source_file_name, source_file_row_number, loaded_at
  FROM dept_sales_raw),
runs AS (SELECT loaded_at, max(report_date) AS mx FROM s GROUP BY loaded_at),
marks AS (SELECT loaded_at, max(mx) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM runs)
SELECT s.store_id, s.department_id, s.report_date, s.weekly_sales, s.is_holiday,
       s.source_file_name, s.source_file_row_number, s.loaded_at AS insert_dts
FROM s JOIN marks m USING (loaded_at)
WHERE m.mark IS NULL OR s.report_date > m.mark
