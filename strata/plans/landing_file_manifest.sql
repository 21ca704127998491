-- Files landed per table and load time, with their line counts.
SELECT 'dept_sales_raw' AS table_name, source_file_name AS file_name, loaded_at, CAST(count(*) AS BIGINT) AS rows FROM dept_sales_raw GROUP BY 2, 3
UNION ALL SELECT 'store_info_raw', source_file_name, loaded_at, count(*) FROM store_info_raw GROUP BY 2, 3
UNION ALL SELECT 'store_features_raw', source_file_name, loaded_at, count(*) FROM store_features_raw GROUP BY 2, 3
UNION ALL SELECT 'product_files', source_file_name, loaded_at, count(*) FROM product_files GROUP BY 2, 3
UNION ALL SELECT 'contact_files', source_file_name, arrived_at, count(*) FROM contact_files GROUP BY 2, 3
UNION ALL SELECT 'staffing_raw', source_file_name, ingested_at, count(*) FROM staffing_raw GROUP BY 2, 3
UNION ALL SELECT 'json_landing', file_name, landed_at, count(*) FROM json_landing GROUP BY 2, 3
