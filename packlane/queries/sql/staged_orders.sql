SELECT
    try_cast(texts[1] AS BIGINT) AS order_id,
    try_cast(texts[2] AS BIGINT) AS customer_id,
    try_strptime(texts[3], '%d-%m-%Y')::DATE AS order_date,
    try_strptime(texts[4], '%d-%m-%Y')::DATE AS promised_ship_date,
    try_cast(texts[5] AS DECIMAL(10,2)) AS order_value,
    try_cast(texts[6] AS INTEGER) AS item_count,
    texts[7] AS order_channel,
    try_cast(texts[8] AS INTEGER) AS priority_flag,
    texts[9] AS status,
    staged_at::DATE AS load_date
FROM staged_fields JOIN bronze_load verdict USING (file_name, target_table)
WHERE target_table = 'raw_orders' AND verdict.status = 'LOADED' AND is_data
