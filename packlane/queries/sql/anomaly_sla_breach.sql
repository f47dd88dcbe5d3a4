SELECT order_id::VARCHAR AS id, 'SLA_BREACH' AS anomaly_type, 'Late shipment' AS description
FROM orders_clean WHERE promised_ship_date < '2024-03-25'
