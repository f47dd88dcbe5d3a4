SELECT hub_id, date_trunc('week', event_time)::DATE AS week_start,
    count(*) AS event_count, count(DISTINCT order_id) AS orders_estimate
FROM events_clean JOIN employees_clean USING (employee_id)
WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND hub_id IS NOT NULL
GROUP BY hub_id, ROLLUP (week_start)
