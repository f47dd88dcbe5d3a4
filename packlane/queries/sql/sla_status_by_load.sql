WITH shipments AS (
    SELECT as_of, order_id, min(event_time) AS ship_time
    FROM events_by_load WHERE event_type = 'ship' GROUP BY ALL
)
SELECT as_of, order_date, order_id, ship_time, promised_ship_date,
    CASE ship_time > promised_ship_date::TIMESTAMP
        WHEN TRUE THEN 'LATE' WHEN FALSE THEN 'ON TIME' ELSE 'NOT SHIPPED' END AS sla_status
FROM orders_by_load LEFT JOIN shipments USING (as_of, order_id)
WHERE is_clean
