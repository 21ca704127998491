-- Typed store attribute lines.
SELECT CAST(store_id AS BIGINT) AS store_id, store_type,
       CAST(CASE WHEN regexp_full_match(store_size, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST(store_size AS DECIMAL(38,10))) END AS BIGINT) AS store_size,
       source_file_name, source_file_row_number, loaded_at
FROM store_info_raw
