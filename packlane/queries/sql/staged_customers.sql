SELECT
    try_cast(texts[1] AS BIGINT) AS customer_id,
    texts[2] AS customer_name,
    texts[3] AS email,
    try_cast(texts[4] AS DECIMAL(38,0)) AS phone,
    texts[5] AS city,
    texts[6] AS state,
    texts[7] AS segment,
    texts[8] AS registration_date,
    staged_at::DATE AS load_date
FROM staged_fields JOIN bronze_load verdict USING (file_name, target_table)
WHERE target_table = 'raw_customers' AND verdict.status = 'LOADED' AND is_data
