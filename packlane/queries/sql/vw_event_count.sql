SELECT order_id, count(event_type) AS total_events FROM events_clean GROUP BY ALL
