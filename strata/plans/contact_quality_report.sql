-- Contact data tests with their severities.
WITH r AS (
  SELECT 'contactfirstname_not_null' AS test_name, 'error' AS severity,
         CAST(count(*) FILTER (WHERE contactfirstname IS NULL) AS BIGINT) AS failures FROM contact_files
  UNION ALL SELECT 'contactlastname_not_null', 'error', count(*) FILTER (WHERE contactlastname IS NULL) FROM contact_files
  UNION ALL SELECT 'territory_accepted', 'warn',
         count(*) FILTER (WHERE territory IS NOT NULL AND territory NOT IN ('NA', 'EMEA', 'APAC', 'Japan')) FROM contact_files
  UNION ALL SELECT 'contact_key_unique_per_file', 'warn', count(*) FROM (
    SELECT 1 FROM contact_files WHERE contactfirstname IS NOT NULL AND contactlastname IS NOT NULL
    GROUP BY source_file_name, arrived_at, contactfirstname, contactlastname HAVING count(*) > 1))
SELECT test_name, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM r
