-- First load of the versioned weekly fact, as DuckDB SQL over the landing tables.
WITH sales AS (
  SELECT CAST(store_id AS BIGINT) AS store_id, CAST(department_id AS BIGINT) AS department_id,
         CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date,
         CASE WHEN regexp_full_match(weekly_sales, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN round(CAST(weekly_sales AS DECIMAL(38,10))) END AS weekly_sales,
         source_file_name, source_file_row_number, loaded_at
  FROM dept_sales_raw
), sales_latest AS (
  SELECT * FROM sales
  QUALIFY row_number() OVER (PARTITION BY report_date, store_id, department_id
                             ORDER BY loaded_at DESC, source_file_name DESC, source_file_row_number DESC) = 1
), stores AS (
  SELECT CAST(store_id AS BIGINT) AS store_id,
         CAST(CASE WHEN regexp_full_match(store_size, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN round(CAST(store_size AS DECIMAL(38,10))) END AS BIGINT) AS store_size
  FROM store_info_raw
  QUALIFY row_number() OVER (PARTITION BY CAST(store_id AS BIGINT)
                             ORDER BY loaded_at DESC, source_file_name DESC, source_file_row_number DESC) = 1
), feats AS (
  SELECT CAST(store_id AS BIGINT) AS store_id,
         CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date,
         temperature, fuel_price, cpi, unemployment,
         markdown_1, markdown_2, markdown_3, markdown_4, markdown_5
  FROM store_features_raw
  QUALIFY row_number() OVER (PARTITION BY CAST(store_id AS BIGINT), CAST(strptime(report_date, '%Y-%m-%d') AS DATE)
                             ORDER BY loaded_at DESC, source_file_name DESC, source_file_row_number DESC) = 1
), feats_num AS (
  SELECT store_id, report_date,
    CAST(CASE WHEN regexp_full_match(temperature, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(temperature AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS store_temperature,
    CAST(CASE WHEN regexp_full_match(fuel_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(fuel_price AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS fuel_price,
    CAST(CASE WHEN regexp_full_match(cpi, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(cpi AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS cpi,
    CAST(CASE WHEN regexp_full_match(unemployment, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(unemployment AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS unemployment,
    CAST(CASE WHEN regexp_full_match(markdown_1, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(markdown_1 AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS markdown1,
    CAST(CASE WHEN regexp_full_match(markdown_2, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(markdown_2 AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS markdown2,
    CAST(CASE WHEN regexp_full_match(markdown_3, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(markdown_3 AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS markdown3,
    CAST(CASE WHEN regexp_full_match(markdown_4, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(markdown_4 AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS markdown4,
    CAST(CASE WHEN regexp_full_match(markdown_5, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(markdown_5 AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS markdown5
  FROM feats
), joined AS (
  SELECT CAST(strftime(s.report_date, '%Y%m%d') AS INTEGER) AS date_id, s.store_id,
         s.department_id AS dept_id, st.store_size,
         CAST(s.weekly_sales AS DECIMAL(38,0)) AS store_weekly_sales,
         f.fuel_price, f.store_temperature, f.unemployment, f.cpi,
         f.markdown1, f.markdown2, f.markdown3, f.markdown4, f.markdown5
  FROM sales_latest s
  JOIN stores st ON st.store_id = s.store_id
  LEFT JOIN feats_num f ON f.store_id = s.store_id AND f.report_date = s.report_date
  WHERE s.report_date IS NOT NULL
)
SELECT *, TIMESTAMP '2026-06-01 00:00:00' AS vrsn_start_date,
       CAST(NULL AS TIMESTAMP) AS vrsn_end_date,
       TIMESTAMP '2026-06-01 00:00:00' AS insert_date,
       TIMESTAMP '2026-06-01 00:00:00' AS update_date,
       md5(concat_ws('||', coalesce(CAST(store_size AS VARCHAR), ''),
                     coalesce(CAST(store_weekly_sales AS VARCHAR), ''),
                     coalesce(CAST(fuel_price AS VARCHAR), ''),
                     coalesce(CAST(store_temperature AS VARCHAR), ''),
                     coalesce(CAST(unemployment AS VARCHAR), ''),
                     coalesce(CAST(cpi AS VARCHAR), ''),
                     coalesce(CAST(markdown1 AS VARCHAR), ''),
                     coalesce(CAST(markdown2 AS VARCHAR), ''),
                     coalesce(CAST(markdown3 AS VARCHAR), ''),
                     coalesce(CAST(markdown4 AS VARCHAR), ''),
                     coalesce(CAST(markdown5 AS VARCHAR), ''))) AS row_hash
FROM joined
