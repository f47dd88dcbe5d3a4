WITH openings AS (
    FROM employee_states WHERE employee_id IS NOT NULL
    QUALIFY (role, shift_start, shift_end, hub_id) IS DISTINCT FROM
        lag((role, shift_start, shift_end, hub_id)) OVER (PARTITION BY employee_id ORDER BY as_of)
)
SELECT * EXCLUDE (as_of), as_of AS start_date,
    lead(as_of) OVER (PARTITION BY employee_id ORDER BY as_of) AS end_date,
    if(end_date IS NULL, 'Y', 'N') AS current_flag
FROM openings
