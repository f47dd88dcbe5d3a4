SELECT table_name, rows_in, rows_in - checked AS rows_superseded,
    checked - rows_out AS rows_rejected, rows_out
FROM (
    SELECT 'customers_clean', count(*), count(DISTINCT row(customer_id)),
        (SELECT count(*) FROM customers_clean) FROM raw_customers
    UNION ALL
    SELECT 'employees_clean', count(*), count(DISTINCT row(employee_id)),
        (SELECT count(*) FROM employees_clean) FROM raw_employees
    UNION ALL
    SELECT 'orders_clean', count(*), count(DISTINCT row(order_id)),
        (SELECT count(*) FROM orders_clean) FROM raw_orders
    UNION ALL
    SELECT 'inventory_clean', count(*), count(DISTINCT row(warehouse_id, sku_id)),
        (SELECT count(*) FROM inventory_clean) FROM raw_inventory
    UNION ALL
    SELECT 'events_clean', count(*), count(DISTINCT row(event_id)),
        (SELECT count(*) FROM events_clean) FROM raw_events
    UNION ALL
    SELECT 'orders_valid', count(*), count(*), (SELECT count(*) FROM orders_valid) FROM orders_clean
    UNION ALL
    SELECT 'events_valid', count(*), count(*), (SELECT count(*) FROM events_valid) FROM events_clean
    UNION ALL
    SELECT 'events_final', count(*), count(*), (SELECT count(*) FROM events_final) FROM events_valid
) t(table_name, rows_in, checked, rows_out)
