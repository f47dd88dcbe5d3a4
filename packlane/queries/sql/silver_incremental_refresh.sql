WITH loads AS (
    SELECT *, lag(load_date) OVER (PARTITION BY table_name ORDER BY load_date) AS load_before
    FROM (
        SELECT 'customers_clean' AS table_name, load_date FROM raw_customers
        UNION SELECT 'employees_clean' AS table_name, load_date FROM raw_employees
        UNION SELECT 'orders_clean' AS table_name, load_date FROM raw_orders
        UNION SELECT 'inventory_clean' AS table_name, load_date FROM raw_inventory
        UNION SELECT 'events_clean' AS table_name, load_date FROM raw_events
    )
), states AS (
    SELECT 'customers_clean' AS table_name, as_of, [customer_id] AS key,
        [registration_date::VARCHAR, customer_name::VARCHAR, email::VARCHAR,
         phone::VARCHAR, city::VARCHAR, state::VARCHAR,
         segment::VARCHAR] AS content
    FROM customers_by_load WHERE is_clean
    UNION ALL
    SELECT 'employees_clean' AS table_name, as_of, [employee_id] AS key,
        [join_date::VARCHAR, name::VARCHAR, role::VARCHAR,
         shift_start::VARCHAR, shift_end::VARCHAR, hub_id::VARCHAR,
         status::VARCHAR] AS content
    FROM employees_by_load WHERE is_clean
    UNION ALL
    SELECT 'orders_clean' AS table_name, as_of, [order_id] AS key,
        [order_date::VARCHAR, customer_id::VARCHAR, promised_ship_date::VARCHAR,
         order_value::VARCHAR, item_count::VARCHAR, order_channel::VARCHAR,
         priority_flag::VARCHAR, status::VARCHAR] AS content
    FROM orders_by_load WHERE is_clean
    UNION ALL
    SELECT 'inventory_clean' AS table_name, as_of, [warehouse_id, sku_id] AS key,
        [last_restock_date::VARCHAR, inventory_id::VARCHAR, sku_name::VARCHAR,
         category::VARCHAR, on_hand_qty::VARCHAR, reserved_qty::VARCHAR,
         reorder_level::VARCHAR] AS content
    FROM inventory_by_load WHERE is_clean
    UNION ALL
    SELECT 'events_clean' AS table_name, as_of, [event_id] AS key,
        [event_time::VARCHAR, order_id::VARCHAR, employee_id::VARCHAR,
         event_type::VARCHAR, remarks::VARCHAR] AS content
    FROM events_by_load WHERE is_clean
), compared AS (
    SELECT l.table_name, load_date,
        any_value(content) FILTER (as_of = load_before) AS before,
        any_value(content) FILTER (as_of = load_date) AS after
    FROM loads l
    LEFT JOIN states s ON s.table_name = l.table_name AND as_of IN (load_date, load_before)
    GROUP BY l.table_name, load_date, key
)
SELECT table_name, load_date,
    count(after) FILTER (before IS NULL) AS inserted,
    count(after) FILTER (before IS NOT NULL AND before IS DISTINCT FROM after) AS updated,
    count(before) FILTER (after IS NULL) AS deleted,
    count(after) AS row_count
FROM compared GROUP BY ALL
