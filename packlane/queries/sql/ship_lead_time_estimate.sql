SELECT order_id, lead_hours AS actual_hours
FROM orders_with_status WHERE order_id IS NOT NULL AND order_date >= '2024-02-26'
