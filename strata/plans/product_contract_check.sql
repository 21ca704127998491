-- Lines breaking the catalog column contract (NOT NULL and maximum lengths).
WITH c AS (
  SELECT source_file_name, source_file_row_number,
         CASE WHEN product_id IN ('', 'NULL', 'null') THEN NULL ELSE product_id END AS product_id,
         CASE WHEN product_name IN ('', 'NULL', 'null') THEN NULL ELSE product_name END AS product_name,
         CASE WHEN category IN ('', 'NULL', 'null') THEN NULL ELSE category END AS category,
         CASE WHEN selling_price IN ('', 'NULL', 'null') THEN NULL ELSE selling_price END AS selling_price,
         CASE WHEN model_number IN ('', 'NULL', 'null') THEN NULL ELSE model_number END AS model_number,
         CASE WHEN about_product IN ('', 'NULL', 'null') THEN NULL ELSE about_product END AS about_product,
         CASE WHEN product_specification IN ('', 'NULL', 'null') THEN NULL ELSE product_specification END AS product_specification,
         CASE WHEN technical_details IN ('', 'NULL', 'null') THEN NULL ELSE technical_details END AS technical_details,
         CASE WHEN shipping_weight IN ('', 'NULL', 'null') THEN NULL ELSE shipping_weight END AS shipping_weight,
         CASE WHEN product_dimensions IN ('', 'NULL', 'null') THEN NULL ELSE product_dimensions END AS product_dimensions
  FROM product_files)
SELECT source_file_name, source_file_row_number, 'product_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS length FROM c WHERE product_id IS NULL
UNION ALL SELECT source_file_name, source_file_row_number, 'product_name', 'not_null', NULL FROM c WHERE product_name IS NULL
UNION ALL SELECT source_file_name, source_file_row_number, 'product_id', 'max_length', length(product_id) FROM c WHERE length(product_id) > 255
UNION ALL SELECT source_file_name, source_file_row_number, 'product_name', 'max_length', length(product_name) FROM c WHERE length(product_name) > 255
UNION ALL SELECT source_file_name, source_file_row_number, 'category', 'max_length', length(category) FROM c WHERE length(category) > 255
UNION ALL SELECT source_file_name, source_file_row_number, 'selling_price', 'max_length', length(selling_price) FROM c WHERE length(selling_price) > 50
UNION ALL SELECT source_file_name, source_file_row_number, 'model_number', 'max_length', length(model_number) FROM c WHERE length(model_number) > 50
UNION ALL SELECT source_file_name, source_file_row_number, 'about_product', 'max_length', length(about_product) FROM c WHERE length(about_product) > 5000
UNION ALL SELECT source_file_name, source_file_row_number, 'product_specification', 'max_length', length(product_specification) FROM c WHERE length(product_specification) > 5000
UNION ALL SELECT source_file_name, source_file_row_number, 'technical_details', 'max_length', length(technical_details) FROM c WHERE length(technical_details) > 50000
UNION ALL SELECT source_file_name, source_file_row_number, 'shipping_weight', 'max_length', length(shipping_weight) FROM c WHERE length(shipping_weight) > 30
UNION ALL SELECT source_file_name, source_file_row_number, 'product_dimensions', 'max_length', length(product_dimensions) FROM c WHERE length(product_dimensions) > 100
