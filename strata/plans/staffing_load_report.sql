-- Per staffing file: lines parsed, loaded, errors and status.
WITH f AS (
  SELECT source_file_name AS file_name, CAST(count(*) AS BIGINT) AS rows_parsed,
         CAST(count(*) FILTER (WHERE NOT (hrs_cna IS NULL AND hrs_cna_emp IS NULL AND hrs_cna_ctr IS NULL
              AND hrs_natrn IS NULL AND hrs_natrn_emp IS NULL AND hrs_natrn_ctr IS NULL
              AND hrs_medaide IS NULL AND hrs_medaide_emp IS NULL AND hrs_medaide_ctr IS NULL)) AS BIGINT) AS rows_loaded
  FROM staffing_raw WHERE contains(source_file_name, 'PBJ_Daily_Nurse_Staffing_') GROUP BY 1)
SELECT file_name, CASE WHEN rows_parsed = rows_loaded THEN 'LOADED' WHEN rows_loaded > 0 THEN 'PARTIALLY_LOADED'
                       ELSE 'LOAD_FAILED' END AS status,
       rows_parsed, rows_loaded, rows_parsed - rows_loaded AS errors FROM f
UNION ALL
SELECT NULL, 'NO_FILES', 0, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM f)
