-- Total sales per region.
SELECT json_extract_string(doc, '$.region') AS region,
       sum(TRY_CAST(json_extract_string(doc, '$.totalsales') AS DOUBLE)) AS total_sales
FROM json_landing WHERE starts_with(file_name, 'customer_sales_') GROUP BY 1
