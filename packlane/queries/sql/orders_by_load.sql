-- The winning row of each key as of each load, and whether it meets the rules.
SELECT as_of, r.* EXCLUDE (load_date),
       (item_count > 0 AND order_value >= 0 AND order_date <= promised_ship_date) IS TRUE AS is_clean
FROM raw_orders r JOIN load_days ON load_date <= as_of
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_of, order_id
    ORDER BY order_date DESC NULLS FIRST, load_date DESC,
        customer_id, promised_ship_date, order_value, item_count, order_channel, priority_flag, status)
