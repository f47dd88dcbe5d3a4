WITH last_steps AS (
    SELECT order_id, last(event_type ORDER BY event_time, event_id) AS last_event_type
    FROM events_clean WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT order_id, customer_id, promised_ship_date, ship_time,
    (coalesce(ship_time::DATE, DATE '2024-03-25') - promised_ship_date)::INTEGER AS days_late,
    last_event_type
FROM orders_with_status LEFT JOIN last_steps USING (order_id)
WHERE promised_ship_date < '2024-03-25'
    AND (ship_time IS NULL OR ship_time::DATE > promised_ship_date)
