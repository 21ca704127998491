-- Weekly store features merged load by load: the newest row of each store and week, without markdowns.
SELECT CAST(store_id AS BIGINT) AS store_id, CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date,
       CAST(CASE WHEN regexp_full_match(temperature, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(temperature AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS temperature,
       CAST(CASE WHEN regexp_full_match(fuel_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(fuel_price AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS fuel_price,
       cpi, unemployment, is_holiday,
       min(loaded_at) OVER (PARTITION BY store_id, report_date) AS insert_dts,
       max(loaded_at) OVER (PARTITION BY store_id, report_date) AS update_dts
FROM store_features_raw
WHERE store_id IS NOT NULL AND report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, report_date ORDER BY loaded_at DESC, source_file_name DESC, source_file_row_number DESC) = 1
