-- Contact source table: each file name taken once, at its first arrival.
WITH first AS (SELECT source_file_name, min(arrived_at) AS arrived_at FROM contact_files GROUP BY 1)
SELECT CASE WHEN contactfirstname IN ('', 'NULL', 'null') THEN NULL ELSE contactfirstname END AS contactfirstname, CASE WHEN contactlastname IN ('', 'NULL', 'null') THEN NULL ELSE contactlastname END AS contactlastname, CASE WHEN customername IN ('', 'NULL', 'null') THEN NULL ELSE customername END AS customername, CASE WHEN phone IN ('', 'NULL', 'null') THEN NULL ELSE phone END AS phone,
       CASE WHEN addressline1 IN ('', 'NULL', 'null') THEN NULL ELSE addressline1 END AS addressline1, CASE WHEN addressline2 IN ('', 'NULL', 'null') THEN NULL ELSE addressline2 END AS addressline2, CASE WHEN city IN ('', 'NULL', 'null') THEN NULL ELSE city END AS city, CASE WHEN state IN ('', 'NULL', 'null') THEN NULL ELSE state END AS state, CASE WHEN postalcode IN ('', 'NULL', 'null') THEN NULL ELSE postalcode END AS postalcode,
       CASE WHEN country IN ('', 'NULL', 'null') THEN NULL ELSE country END AS country, CASE WHEN territory IN ('', 'NULL', 'null') THEN NULL ELSE territory END AS territory,
       c.source_file_name, c.source_file_row_number, c.arrived_at AS loaded_at
FROM contact_files c JOIN first USING (source_file_name, arrived_at)
