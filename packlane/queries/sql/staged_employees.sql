SELECT
    try_cast(texts[1] AS BIGINT) AS employee_id,
    texts[2] AS name,
    texts[3] AS role,
    texts[4] AS shift_start,
    texts[5] AS shift_end,
    try_cast(texts[6] AS BIGINT) AS hub_id,
    texts[7] AS join_date,
    texts[8] AS status,
    staged_at::DATE AS load_date
FROM staged_fields JOIN bronze_load verdict USING (file_name, target_table)
WHERE target_table = 'raw_employees' AND verdict.status = 'LOADED' AND is_data
