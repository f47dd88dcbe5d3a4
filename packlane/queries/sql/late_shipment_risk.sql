SELECT order_id, sla_status <> 'ON TIME' AS missed
FROM orders_with_status WHERE order_id IS NOT NULL AND order_date >= '2024-02-26'
