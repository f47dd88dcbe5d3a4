SELECT floor(10000 * count(*) FILTER (flagged) / nullif(count(order_id), 0) + 0.5) / 100
    AS anomaly_rate_percentage
FROM (
    SELECT order_id, order_id::VARCHAR IN (SELECT id FROM detect_anomalies) AS flagged
    FROM orders_clean
)
