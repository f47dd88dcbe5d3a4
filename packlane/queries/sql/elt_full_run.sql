SELECT 'gold' AS layer, 'data_lineage' AS object_name, 1::BIGINT AS row_count
UNION ALL SELECT 'bronze', 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'bronze', 'raw_employees', count(*) FROM raw_employees
UNION ALL SELECT 'bronze', 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'bronze', 'raw_inventory', count(*) FROM raw_inventory
UNION ALL SELECT 'bronze', 'raw_events', count(*) FROM raw_events
UNION ALL SELECT 'silver', 'customers_clean', count(*) FROM customers_clean
UNION ALL SELECT 'silver', 'employees_clean', count(*) FROM employees_clean
UNION ALL SELECT 'silver', 'orders_clean', count(*) FROM orders_clean
UNION ALL SELECT 'silver', 'inventory_clean', count(*) FROM inventory_clean
UNION ALL SELECT 'silver', 'events_clean', count(*) FROM events_clean
UNION ALL SELECT 'silver', 'orders_valid', count(*) FROM orders_valid
UNION ALL SELECT 'silver', 'events_valid', count(*) FROM events_valid
UNION ALL SELECT 'silver', 'events_final', count(*) FROM events_final
UNION ALL SELECT 'silver', 'anomaly_log', count(*) FROM detect_anomalies
UNION ALL SELECT 'gold', 'exception_log', count(*) FROM exception_log
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dim_customers_init
UNION ALL SELECT 'gold', 'dim_employees', count(*) FROM dim_employees_init
UNION ALL SELECT 'gold', 'kpi_sla_score', count(*) FROM kpi_sla_score
UNION ALL SELECT 'gold', 'kpi_throughput_rate', count(*) FROM kpi_throughput_rate
UNION ALL SELECT 'gold', 'kpi_employee_productivity', count(*) FROM kpi_employee_productivity
UNION ALL SELECT 'gold', 'kpi_inventory_availability', count(*) FROM kpi_inventory_availability
UNION ALL SELECT 'gold', 'kpi_anomaly_rate', count(*) FROM kpi_anomaly_rate
UNION ALL SELECT 'gold', 'vw_ship_time_per_order', count(*) FROM vw_ship_time_per_order
UNION ALL SELECT 'gold', 'vw_sla_status', count(*) FROM vw_sla_status
UNION ALL SELECT 'gold', 'vw_event_sequence', count(*) FROM vw_event_sequence
UNION ALL SELECT 'gold', 'vw_event_count', count(*) FROM vw_event_count
UNION ALL SELECT 'gold', 'vw_missing_shipments', count(*) FROM vw_missing_shipments
UNION ALL SELECT 'gold', 'vw_sla_breakdown', count(*) FROM vw_sla_breakdown
