-- Staffing bronze rows: matching files, first arrival, short rows rejected, null tokens removed.
WITH first AS (SELECT source_file_name, min(ingested_at) AS ingested_at FROM staffing_raw
               WHERE contains(source_file_name, 'PBJ_Daily_Nurse_Staffing_') GROUP BY 1)
SELECT  CASE WHEN provnum IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE provnum END AS provnum, CASE WHEN provname IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE provname END AS provname, CASE WHEN city IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE city END AS city, CASE WHEN state IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE state END AS state, CASE WHEN county_name IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE county_name END AS county_name, CASE WHEN county_fips IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE county_fips END AS county_fips, CASE WHEN cy_qtr IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE cy_qtr END AS cy_qtr, CASE WHEN workdate IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE workdate END AS workdate, CASE WHEN mdscensus IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE mdscensus END AS mdscensus, CASE WHEN hrs_rndon IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_rndon END AS hrs_rndon, CASE WHEN hrs_rndon_emp IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_rndon_emp END AS hrs_rndon_emp, CASE WHEN hrs_rndon_ctr IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_rndon_ctr END AS hrs_rndon_ctr, CASE WHEN hrs_rnadmin IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_rnadmin END AS hrs_rnadmin, CASE WHEN hrs_rnadmin_emp IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_rnadmin_emp END AS hrs_rnadmin_emp, CASE WHEN hrs_rnadmin_ctr IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_rnadmin_ctr END AS hrs_rnadmin_ctr, CASE WHEN hrs_rn IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_rn END AS hrs_rn, CASE WHEN hrs_rn_emp IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_rn_emp END AS hrs_rn_emp, CASE WHEN hrs_rn_ctr IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_rn_ctr END AS hrs_rn_ctr, CASE WHEN hrs_lpnadmin IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_lpnadmin END AS hrs_lpnadmin, CASE WHEN hrs_lpnadmin_emp IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_lpnadmin_emp END AS hrs_lpnadmin_emp, CASE WHEN hrs_lpnadmin_ctr IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_lpnadmin_ctr END AS hrs_lpnadmin_ctr, CASE WHEN hrs_lpn IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_lpn END AS hrs_lpn, CASE WHEN hrs_lpn_emp IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_lpn_emp END AS hrs_lpn_emp, CASE WHEN hrs_lpn_ctr IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_lpn_ctr END AS hrs_lpn_ctr, CASE WHEN hrs_cna IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_cna END AS hrs_cna, CASE WHEN hrs_cna_emp IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_cna_emp END AS hrs_cna_emp, CASE WHEN hrs_cna_ctr IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_cna_ctr END AS hrs_cna_ctr, CASE WHEN hrs_natrn IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_natrn END AS hrs_natrn, CASE WHEN hrs_natrn_emp IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_natrn_emp END AS hrs_natrn_emp, CASE WHEN hrs_natrn_ctr IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_natrn_ctr END AS hrs_natrn_ctr, CASE WHEN hrs_medaide IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_medaide END AS hrs_medaide, CASE WHEN hrs_medaide_emp IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_medaide_emp END AS hrs_medaide_emp, CASE WHEN hrs_medaide_ctr IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE hrs_medaide_ctr END AS hrs_medaide_ctr,
       s.source_file_name AS _src_file_name, s.source_file_row_number AS _src_row_number,
       s.ingested_at AS _ingested_at
FROM staffing_raw s JOIN first USING (source_file_name, ingested_at)
WHERE NOT (hrs_cna IS NULL AND hrs_cna_emp IS NULL AND hrs_cna_ctr IS NULL AND hrs_natrn IS NULL
           AND hrs_natrn_emp IS NULL AND hrs_natrn_ctr IS NULL AND hrs_medaide IS NULL
           AND hrs_medaide_emp IS NULL AND hrs_medaide_ctr IS NULL)
