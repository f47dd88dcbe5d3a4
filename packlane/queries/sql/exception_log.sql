SELECT 'ORDERS' AS table_name, order_id::VARCHAR AS record_id, error_type, error_message,
    TIMESTAMP '2024-03-25 00:00:00' AS created_at
FROM (
    SELECT order_id, 'MISSING_CUSTOMER' AS error_type, 'Customer not found' AS error_message
    FROM orders_clean ANTI JOIN customers_clean USING (customer_id)
    UNION ALL
    SELECT order_id, 'TIMELINE_ERROR', 'Invalid date'
    FROM orders_by_load WHERE as_of = '9999-12-31' AND order_date > promised_ship_date
)
