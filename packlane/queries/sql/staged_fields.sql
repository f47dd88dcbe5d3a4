-- Each staged record with its table, whether it has the right shape, and the text of its fields.
SELECT *,
    'raw_' || nullif(regexp_extract(
        file_name, '(customers|employees|orders|inventory|events)_master\.csv$', 1), ''
    ) AS target_table,
    target_table IS NOT NULL AND record_no <> 1 AS is_data,
    regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\n]*),', 1) AS fields,
    list_aggr(fields, 'string_agg', ',') = record_text AND len(fields) = CASE
        WHEN target_table IN ('raw_orders', 'raw_inventory') THEN 9
        WHEN target_table = 'raw_events' THEN 6
        ELSE 8 END AS has_shape,
    [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') WHEN f NOT IN ('', '\N') THEN f END
        FOR f IN fields] AS texts
FROM stage_records
