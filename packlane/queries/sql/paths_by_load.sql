SELECT as_of, order_id, string_agg(event_type, ' -> ' ORDER BY event_time, event_id) AS path
FROM events_by_load WHERE is_clean GROUP BY ALL
