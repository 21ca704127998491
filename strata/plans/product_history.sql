-- Product SCD2 history over the extracts, attributes compared ignoring case.
WITH c AS (
  SELECT lower(CASE WHEN product_id IN ('', 'NULL', 'null') THEN NULL ELSE product_id END) AS product_id,
         CASE WHEN product_name IN ('', 'NULL', 'null') THEN NULL ELSE product_name END AS product_name,
         CASE WHEN category IN ('', 'NULL', 'null') THEN NULL ELSE category END AS category,
         CASE WHEN selling_price IN ('', 'NULL', 'null') THEN NULL ELSE selling_price END AS selling_price,
         CASE WHEN model_number IN ('', 'NULL', 'null') THEN NULL ELSE model_number END AS model_number,
         CASE WHEN about_product IN ('', 'NULL', 'null') THEN NULL ELSE about_product END AS about_product,
         CASE WHEN product_specification IN ('', 'NULL', 'null') THEN NULL ELSE product_specification END AS product_specification,
         CASE WHEN technical_details IN ('', 'NULL', 'null') THEN NULL ELSE technical_details END AS technical_details,
         CASE WHEN shipping_weight IN ('', 'NULL', 'null') THEN NULL ELSE shipping_weight END AS shipping_weight,
         CASE WHEN product_dimensions IN ('', 'NULL', 'null') THEN NULL ELSE product_dimensions END AS product_dimensions,
         loaded_at, source_file_row_number
  FROM product_files
), snap AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY loaded_at, product_id ORDER BY source_file_row_number DESC) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1
     OR lower(product_name) IS DISTINCT FROM lower(lag(product_name) OVER w)
     OR lower(category) IS DISTINCT FROM lower(lag(category) OVER w)
     OR lower(selling_price) IS DISTINCT FROM lower(lag(selling_price) OVER w)
     OR lower(model_number) IS DISTINCT FROM lower(lag(model_number) OVER w)
     OR lower(about_product) IS DISTINCT FROM lower(lag(about_product) OVER w)
     OR lower(product_specification) IS DISTINCT FROM lower(lag(product_specification) OVER w)
     OR lower(technical_details) IS DISTINCT FROM lower(lag(technical_details) OVER w)
     OR lower(shipping_weight) IS DISTINCT FROM lower(lag(shipping_weight) OVER w)
     OR lower(product_dimensions) IS DISTINCT FROM lower(lag(product_dimensions) OVER w) AS opens
  FROM snap WINDOW w AS (PARTITION BY product_id ORDER BY loaded_at)
)
SELECT product_id, product_name, category, selling_price, model_number, about_product,
       product_specification, technical_details, shipping_weight, product_dimensions,
       loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY product_id ORDER BY loaded_at) AS valid_to
FROM marked WHERE opens
