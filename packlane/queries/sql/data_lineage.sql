SELECT 'orders_clean' AS table_name, as_of::TIMESTAMP AS load_time,
    count(*) FILTER (is_clean) AS records_loaded
FROM orders_by_load WHERE as_of IN (SELECT load_date FROM raw_orders) GROUP BY as_of
