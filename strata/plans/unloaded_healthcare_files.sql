-- Landed healthcare files of which no row is loaded; provider lines hold 20 fields, so 19 commas outside quotes.
WITH staffing AS (
  SELECT source_file_name AS file_name, contains(source_file_name, 'PBJ_Daily_Nurse_Staffing_') AS matched,
         coalesce(hrs_cna, hrs_cna_emp, hrs_cna_ctr, hrs_natrn, hrs_natrn_emp, hrs_natrn_ctr, hrs_medaide, hrs_medaide_emp, hrs_medaide_ctr) IS NOT NULL AS good
  FROM staffing_raw),
provider AS (
  SELECT file_name, regexp_full_match(file_name, '.*NH_ProviderInfo_.*\.csv') AS matched,
         line_no > 1 AND length(regexp_replace(regexp_replace(line, '"[^"]*"', '', 'g'), '[^,]', '', 'g')) = 19 AS good
  FROM provider_landing),
every AS (SELECT 'staffing_raw' AS table_name, * FROM staffing UNION ALL SELECT 'provider_landing', * FROM provider)
SELECT table_name, file_name, CASE WHEN matched THEN 'NOTHING_LOADED' ELSE 'NOT_MATCHED' END AS reason
FROM every GROUP BY table_name, file_name, matched HAVING NOT bool_or(matched AND good)
