WITH waits AS (
    SELECT hub_id, event_type AS last_step, event_time AS began, lead(event_time) OVER flow AS over_at
    FROM events_final JOIN employees_clean USING (employee_id)
    WINDOW flow AS (PARTITION BY order_id ORDER BY event_time, event_id)
    QUALIFY NOT bool_or(event_type = 'ship') OVER flow
), hours AS (
    SELECT hub_id, last_step, date_trunc('hour', moment) AS event_hour,
        count(*) FILTER (is_start) AS started, count(*) FILTER (NOT is_start) AS ended
    FROM (
        SELECT hub_id, last_step, began AS moment, TRUE AS is_start FROM waits
        UNION ALL
        SELECT hub_id, last_step, over_at, FALSE FROM waits WHERE over_at IS NOT NULL
    )
    GROUP BY ALL
)
SELECT *,
    sum(started - ended) OVER (PARTITION BY hub_id, last_step ORDER BY event_hour)::BIGINT AS waiting
FROM hours
