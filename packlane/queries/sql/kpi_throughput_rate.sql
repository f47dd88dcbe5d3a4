SELECT hub_id, time_bucket(INTERVAL 1 HOUR, event_time) AS event_hour, count(*) AS events_per_hour
FROM events_clean JOIN employees_clean USING (employee_id) GROUP BY ALL
