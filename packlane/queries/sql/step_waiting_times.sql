WITH waits AS (
    SELECT event_type AS from_type, lead(event_type) OVER flow AS to_type,
        epoch(lead(event_time) OVER flow - event_time) AS seconds
    FROM events_clean WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW flow AS (PARTITION BY order_id ORDER BY event_time, event_id)
)
SELECT from_type, to_type, count(*) AS moves,
    avg(seconds) AS mean_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM waits WHERE to_type IS NOT NULL GROUP BY ALL
