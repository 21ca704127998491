-- Store-department dimension with each store's latest type and size.
WITH pairs AS (SELECT DISTINCT CAST(store_id AS BIGINT) AS store_id, CAST(department_id AS BIGINT) AS dept_id FROM dept_sales_raw),
st AS (
  SELECT CAST(store_id AS BIGINT) AS store_id, store_type,
         CAST(CASE WHEN regexp_full_match(store_size, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(store_size AS DECIMAL(38,10))) END AS BIGINT) AS store_size
  FROM store_info_raw
  QUALIFY row_number() OVER (PARTITION BY CAST(store_id AS BIGINT)
                             ORDER BY loaded_at DESC, source_file_name DESC, source_file_row_number DESC) = 1)
SELECT p.store_id, p.dept_id, st.store_type, st.store_size,
       TIMESTAMP '2026-06-01 00:00:00' AS insert_date, TIMESTAMP '2026-06-01 00:00:00' AS update_date
FROM pairs p LEFT JOIN st ON st.store_id = p.store_id
