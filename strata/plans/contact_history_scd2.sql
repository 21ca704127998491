-- Contact SCD2 history over phone, city and first address line, one run per taken file.
WITH first AS (SELECT source_file_name, min(arrived_at) AS arrived_at FROM contact_files GROUP BY 1),
t AS (
  SELECT CASE WHEN contactfirstname IN ('', 'NULL', 'null') THEN NULL ELSE contactfirstname END AS contactfirstname, CASE WHEN contactlastname IN ('', 'NULL', 'null') THEN NULL ELSE contactlastname END AS contactlastname, CASE WHEN customername IN ('', 'NULL', 'null') THEN NULL ELSE customername END AS customername, CASE WHEN phone IN ('', 'NULL', 'null') THEN NULL ELSE phone END AS phone,
         CASE WHEN addressline1 IN ('', 'NULL', 'null') THEN NULL ELSE addressline1 END AS addressline1, CASE WHEN addressline2 IN ('', 'NULL', 'null') THEN NULL ELSE addressline2 END AS addressline2, CASE WHEN city IN ('', 'NULL', 'null') THEN NULL ELSE city END AS city, CASE WHEN state IN ('', 'NULL', 'null') THEN NULL ELSE state END AS state, CASE WHEN postalcode IN ('', 'NULL', 'null') THEN NULL ELSE postalcode END AS postalcode,
         CASE WHEN country IN ('', 'NULL', 'null') THEN NULL ELSE country END AS country, CASE WHEN territory IN ('', 'NULL', 'null') THEN NULL ELSE territory END AS territory, c.source_file_name, c.source_file_row_number, c.arrived_at
  FROM contact_files c JOIN first USING (source_file_name, arrived_at)),
snap AS (
  SELECT * FROM t WHERE contactfirstname IS NOT NULL AND contactlastname IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file_name, contactfirstname, contactlastname
                             ORDER BY source_file_row_number DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1
            OR phone IS DISTINCT FROM lag(phone) OVER w
            OR city IS DISTINCT FROM lag(city) OVER w
            OR addressline1 IS DISTINCT FROM lag(addressline1) OVER w AS opens
  FROM snap WINDOW w AS (PARTITION BY contactfirstname, contactlastname ORDER BY arrived_at))
SELECT contactfirstname, contactlastname, customername, phone, addressline1, addressline2, city,
       state, postalcode, country, territory, arrived_at AS valid_from,
       lead(arrived_at) OVER (PARTITION BY contactfirstname, contactlastname ORDER BY arrived_at) AS valid_to
FROM marked WHERE opens
