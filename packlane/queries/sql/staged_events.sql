SELECT
    try_cast(texts[1] AS BIGINT) AS event_id,
    try_cast(texts[2] AS BIGINT) AS order_id,
    try_cast(texts[3] AS BIGINT) AS employee_id,
    texts[4] AS event_type,
    try_cast(texts[5] AS TIMESTAMP) AS event_time,
    texts[6] AS remarks,
    staged_at::DATE AS load_date
FROM staged_fields JOIN bronze_load verdict USING (file_name, target_table)
WHERE target_table = 'raw_events' AND verdict.status = 'LOADED' AND is_data
