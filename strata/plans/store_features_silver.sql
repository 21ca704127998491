-- Typed weekly store feature lines.
SELECT CAST(store_id AS BIGINT) AS store_id, CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date,
       CAST(CASE WHEN regexp_full_match(temperature, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(temperature AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS temperature,
       CAST(CASE WHEN regexp_full_match(fuel_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(fuel_price AS DECIMAL(38,10))) END AS DECIMAL(38,0)) AS fuel_price,
       markdown_1, markdown_2, markdown_3, markdown_4, markdown_5, cpi, unemployment, is_holiday,
       source_file_name, source_file_row_number, loaded_at
FROM store_features_raw
