-- Target after delete+insert loads of every extract on the exact product id.
SELECT CASE WHEN product_id IN ('', 'NULL', 'null') THEN NULL ELSE product_id END AS product_id,
       CASE WHEN product_name IN ('', 'NULL', 'null') THEN NULL ELSE product_name END AS product_name,
       CASE WHEN category IN ('', 'NULL', 'null') THEN NULL ELSE category END AS category,
       CASE WHEN selling_price IN ('', 'NULL', 'null') THEN NULL ELSE selling_price END AS selling_price,
       CASE WHEN model_number IN ('', 'NULL', 'null') THEN NULL ELSE model_number END AS model_number,
       CASE WHEN about_product IN ('', 'NULL', 'null') THEN NULL ELSE about_product END AS about_product,
       CASE WHEN product_specification IN ('', 'NULL', 'null') THEN NULL ELSE product_specification END AS product_specification,
       CASE WHEN technical_details IN ('', 'NULL', 'null') THEN NULL ELSE technical_details END AS technical_details,
       CASE WHEN shipping_weight IN ('', 'NULL', 'null') THEN NULL ELSE shipping_weight END AS shipping_weight,
       CASE WHEN product_dimensions IN ('', 'NULL', 'null') THEN NULL ELSE product_dimensions END AS product_dimensions,
       source_file_name, source_file_row_number, loaded_at AS insert_dts
FROM product_files
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY product_id)
