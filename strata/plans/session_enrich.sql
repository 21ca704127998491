-- Events as sessions with the country name and continent of their code.
WITH seed AS (
  SELECT CAST(n.n_nationkey AS VARCHAR) AS country_code, n.n_name AS country_name, r.r_name AS continent
  FROM nation n LEFT JOIN region r ON n.n_regionkey = r.r_regionkey)
SELECT e.event_id AS session_id, e.user_id, e.ts AS start_time, s.country_name, s.continent,
       TIMESTAMP '2024-02-01 00:00:00' AS insert_dts
FROM events e LEFT JOIN seed s ON s.country_code = CAST(e.user_id % 30 AS VARCHAR)
