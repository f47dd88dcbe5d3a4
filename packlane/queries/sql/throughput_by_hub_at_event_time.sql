SELECT v.hub_id, event_time::DATE AS event_date,
    count(*) AS event_count, count(DISTINCT employee_id) AS employee_count,
    count(*) FILTER (v.hub_id IS DISTINCT FROM today.hub_id) AS moved_events
FROM events_clean
JOIN dim_employees_history v USING (employee_id)
JOIN dim_employees_history today USING (employee_id)
WHERE today.current_flag = 'Y'
    AND v.start_date <= event_time::DATE AND event_time::DATE < coalesce(v.end_date, 'infinity')
GROUP BY ALL
