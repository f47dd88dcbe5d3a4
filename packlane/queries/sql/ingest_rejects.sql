SELECT file_name, record_no, target_table, 'BAD_SHAPE' AS error_type,
    NULL::VARCHAR AS column_name, record_text
FROM staged_fields WHERE is_data AND has_shape IS NOT TRUE
UNION ALL
SELECT file_name, record_no, target_table, 'BAD_VALUE', arg_min(column_name, place), record_text
FROM (SELECT *, texts[place] AS t FROM staged_fields JOIN typed_columns USING (target_table))
WHERE is_data AND has_shape AND t IS NOT NULL AND NOT CASE kind
    WHEN 'BIGINT' THEN regexp_full_match(t, '[+-]?\d+')
        AND try_cast(t AS BIGINT) IS NOT NULL
    WHEN 'INTEGER' THEN regexp_full_match(t, '[+-]?\d+')
        AND try_cast(t AS INTEGER) IS NOT NULL
    WHEN 'DECIMAL(38,0)' THEN regexp_full_match(t, '[+-]?0*\d{1,38}')
    WHEN 'DECIMAL(10,2)' THEN regexp_full_match(t, '[+-]?\d+(\.\d+)?')
        AND try_cast(t AS DECIMAL(10,2)) IS NOT NULL
    WHEN 'DATE' THEN regexp_full_match(t, '\d\d-\d\d-\d{4}')
        AND try_strptime(t, '%d-%m-%Y') IS NOT NULL
    ELSE regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
END
GROUP BY file_name, record_no, target_table, record_text
