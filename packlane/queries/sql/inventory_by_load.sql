-- The winning row of each key as of each load, and whether it meets the rules.
SELECT as_of, r.* EXCLUDE (load_date),
       (on_hand_qty >= 0 AND reserved_qty >= 0) IS TRUE AS is_clean
FROM raw_inventory r JOIN load_days ON load_date <= as_of
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_of, warehouse_id, sku_id
    ORDER BY last_restock_date DESC NULLS FIRST, load_date DESC,
        inventory_id, sku_name, category, on_hand_qty, reserved_qty, reorder_level)
