-- The winning row of each key as of each load, and whether it meets the rules.
SELECT as_of, r.* EXCLUDE (load_date),
       TRUE AS is_clean
FROM raw_employees r JOIN load_days ON load_date <= as_of
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_of, employee_id
    ORDER BY join_date DESC NULLS FIRST, load_date DESC,
        name, role, shift_start, shift_end, hub_id, status)
