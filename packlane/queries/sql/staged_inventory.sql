SELECT
    try_cast(texts[1] AS BIGINT) AS inventory_id,
    try_cast(texts[2] AS BIGINT) AS sku_id,
    texts[3] AS sku_name,
    texts[4] AS category,
    try_cast(texts[5] AS INTEGER) AS on_hand_qty,
    try_cast(texts[6] AS INTEGER) AS reserved_qty,
    try_cast(texts[7] AS INTEGER) AS reorder_level,
    try_strptime(texts[8], '%d-%m-%Y')::DATE AS last_restock_date,
    try_cast(texts[9] AS BIGINT) AS warehouse_id,
    staged_at::DATE AS load_date
FROM staged_fields JOIN bronze_load verdict USING (file_name, target_table)
WHERE target_table = 'raw_inventory' AND verdict.status = 'LOADED' AND is_data
