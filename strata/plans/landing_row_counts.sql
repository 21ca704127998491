-- Row count of every landing table.
SELECT 'dept_sales_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dept_sales_raw
UNION ALL SELECT 'store_info_raw', count(*) FROM store_info_raw
UNION ALL SELECT 'store_features_raw', count(*) FROM store_features_raw
UNION ALL SELECT 'product_files', count(*) FROM product_files
UNION ALL SELECT 'contact_files', count(*) FROM contact_files
UNION ALL SELECT 'staffing_raw', count(*) FROM staffing_raw
UNION ALL SELECT 'hr_employees', count(*) FROM hr_employees
UNION ALL SELECT 'json_landing', count(*) FROM json_landing
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'follows', count(*) FROM follows
UNION ALL SELECT 'posts', count(*) FROM posts
UNION ALL SELECT 'comments', count(*) FROM comments
