WITH contents(target_table, row_count, distinct_ids) AS (
    SELECT 'raw_customers', count(*), count(DISTINCT customer_id) FROM staged_customers
    UNION ALL
    SELECT 'raw_employees', count(*), count(DISTINCT employee_id) FROM staged_employees
    UNION ALL
    SELECT 'raw_orders', count(*), count(DISTINCT order_id) FROM staged_orders
    UNION ALL
    SELECT 'raw_inventory', count(*), count(DISTINCT inventory_id) FROM staged_inventory
    UNION ALL
    SELECT 'raw_events', count(*), count(DISTINCT event_id) FROM staged_events
)
SELECT target_table,
    count(*) FILTER (status = 'LOADED') AS files_loaded,
    count(*) FILTER (status = 'LOAD_FAILED') AS files_failed,
    row_count, distinct_ids
FROM contents LEFT JOIN bronze_load USING (target_table) GROUP BY ALL
