-- The CSV columns that are not plain text.
FROM (VALUES
    ('raw_customers', 1, 'customer_id', 'BIGINT'),
    ('raw_customers', 4, 'phone', 'DECIMAL(38,0)'),
    ('raw_employees', 1, 'employee_id', 'BIGINT'),
    ('raw_employees', 6, 'hub_id', 'BIGINT'),
    ('raw_orders', 1, 'order_id', 'BIGINT'),
    ('raw_orders', 2, 'customer_id', 'BIGINT'),
    ('raw_orders', 3, 'order_date', 'DATE'),
    ('raw_orders', 4, 'promised_ship_date', 'DATE'),
    ('raw_orders', 5, 'order_value', 'DECIMAL(10,2)'),
    ('raw_orders', 6, 'item_count', 'INTEGER'),
    ('raw_orders', 8, 'priority_flag', 'INTEGER'),
    ('raw_inventory', 1, 'inventory_id', 'BIGINT'),
    ('raw_inventory', 2, 'sku_id', 'BIGINT'),
    ('raw_inventory', 5, 'on_hand_qty', 'INTEGER'),
    ('raw_inventory', 6, 'reserved_qty', 'INTEGER'),
    ('raw_inventory', 7, 'reorder_level', 'INTEGER'),
    ('raw_inventory', 8, 'last_restock_date', 'DATE'),
    ('raw_inventory', 9, 'warehouse_id', 'BIGINT'),
    ('raw_events', 1, 'event_id', 'BIGINT'),
    ('raw_events', 2, 'order_id', 'BIGINT'),
    ('raw_events', 3, 'employee_id', 'BIGINT'),
    ('raw_events', 5, 'event_time', 'TIMESTAMP')
) t(target_table, place, column_name, kind)
