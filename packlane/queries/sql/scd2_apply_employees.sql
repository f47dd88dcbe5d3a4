WITH held AS (
    SELECT * EXCLUDE (as_of) FROM employee_states WHERE as_of = '2024-02-12'
), fresh AS (
    SELECT * EXCLUDE (as_of) FROM employee_states
    WHERE as_of = '9999-12-31' AND employee_id IS NOT NULL
), changed AS (
    SELECT employee_id, DATE '2024-03-25' AS end_date FROM held h JOIN fresh f USING (employee_id)
    WHERE (h.role, h.shift_start, h.shift_end, h.hub_id)
        IS DISTINCT FROM (f.role, f.shift_start, f.shift_end, f.hub_id)
)
SELECT held.*, DATE '2024-02-12' AS start_date, end_date,
    if(end_date IS NULL, 'Y', 'N') AS current_flag
FROM held LEFT JOIN changed USING (employee_id)
UNION ALL
SELECT *, DATE '2024-03-25', NULL, 'Y'
FROM fresh ANTI JOIN (FROM held ANTI JOIN changed USING (employee_id)) USING (employee_id)
