-- Typed purchase columns from the flat customer sales documents.
SELECT file_name, line_no,
  CAST(round(TRY_CAST(json_extract_string(doc, '$.customerid') AS DECIMAL(38,9))) AS BIGINT) AS customerid,
  json_extract_string(doc, '$.name') AS name,
  json_extract_string(doc, '$.email') AS email,
  json_extract_string(doc, '$.region') AS region,
  json_extract_string(doc, '$.country') AS country,
  json_extract_string(doc, '$.productname') AS productname,
  json_extract_string(doc, '$.productbrand') AS productbrand,
  CAST(round(TRY_CAST(json_extract_string(doc, '$.quantity') AS DECIMAL(38,9))) AS BIGINT) AS quantity,
  TRY_CAST(json_extract_string(doc, '$.priceperunit') AS DOUBLE) AS priceperunit,
  TRY_CAST(json_extract_string(doc, '$.totalsales') AS DOUBLE) AS totalsales,
  json_extract_string(doc, '$.purchasemode') AS purchasemode,
  json_extract_string(doc, '$.modeofpayment') AS modeofpayment,
  TRY_CAST(json_extract_string(doc, '$.purchasedate') AS DATE) AS purchasedate
FROM json_landing WHERE starts_with(file_name, 'customer_sales_')
