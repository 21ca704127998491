-- Age of the newest staffing load at 2025-09-01.
SELECT max(ingested_at) AS newest_load,
       CAST(floor(epoch_us(TIMESTAMP '2025-09-01 00:00:00' - max(ingested_at)) / 3600000000) AS BIGINT) AS age_hours,
       CASE WHEN floor(epoch_us(TIMESTAMP '2025-09-01 00:00:00' - max(ingested_at)) / 3600000000) < 24 THEN 'pass'
            WHEN floor(epoch_us(TIMESTAMP '2025-09-01 00:00:00' - max(ingested_at)) / 3600000000) < 48 THEN 'warn'
            ELSE 'error' END AS status
FROM staffing_raw
