SELECT *, sign(shift_hours) * floor(100 * total_events / nullif(abs(shift_hours), 0) + 0.5)::BIGINT
    / 100 AS productivity_index
FROM (
    SELECT employee_id,
        (SELECT count(event_id) FROM events_clean WHERE employee_id = staff.employee_id)
            AS total_events,
        date_diff('hour', shift_start, shift_end) AS shift_hours
    FROM dim_employees_init staff
)
