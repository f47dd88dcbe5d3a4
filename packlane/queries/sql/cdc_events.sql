SELECT *, count(*) OVER (PARTITION BY event_id) = 2 AS is_update
FROM (
    SELECT *, 'DELETE' AS action FROM (FROM events_at_mid_period EXCEPT FROM events_clean)
    UNION ALL
    SELECT *, 'INSERT' FROM (FROM events_clean EXCEPT FROM events_at_mid_period)
)
