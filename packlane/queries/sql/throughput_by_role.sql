SELECT viewer_role, time_bucket(INTERVAL 1 HOUR, event_time) AS event_hour,
    count(*) AS events_per_hour, count(DISTINCT hub_id) AS active_hubs
FROM events_clean JOIN employees_rls USING (employee_id) GROUP BY ALL
