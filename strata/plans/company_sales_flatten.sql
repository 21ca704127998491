-- One row per company, region and product of the company sales documents.
WITH c AS (
  SELECT file_name, line_no, unnest(json_keys(doc, '$.companies')) AS company,
         json_extract(doc, '$.companies') AS cs
  FROM json_landing WHERE starts_with(file_name, 'company_sales_')
), c2 AS (SELECT file_name, line_no, company, cs -> company AS cj FROM c),
r AS (SELECT *, unnest(json_keys(cj, '$.regions')) AS region FROM c2),
r2 AS (SELECT *, json_extract(cj, '$.regions') -> region AS rj FROM r),
p AS (SELECT *, unnest(json_keys(rj, '$.products')) AS product FROM r2),
p2 AS (SELECT *, json_extract(rj, '$.products') -> product AS pj FROM p)
SELECT file_name, line_no, company,
  json_extract_string(cj, '$.sales_period') AS sales_period,
  TRY_CAST(json_extract_string(cj, '$.total_revenue') AS DOUBLE) AS total_revenue,
  CAST(round(TRY_CAST(json_extract_string(cj, '$.total_units_sold') AS DECIMAL(38,9))) AS BIGINT) AS total_units_sold,
  region,
  TRY_CAST(json_extract_string(rj, '$.total_sales') AS DOUBLE) AS total_sales,
  product,
  CAST(round(TRY_CAST(json_extract_string(pj, '$.units_sold') AS DECIMAL(38,9))) AS BIGINT) AS units_sold,
  TRY_CAST(json_extract_string(pj, '$.revenue') AS DOUBLE) AS revenue
FROM p2
