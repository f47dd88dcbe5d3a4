-- The winning row of each key as of each load, and whether it meets the rules.
SELECT as_of, r.* EXCLUDE (load_date),
       (event_type IN ('pick', 'pack', 'qc', 'ship', 'rework', 'qc_failed')) IS TRUE AS is_clean
FROM raw_events r JOIN load_days ON load_date <= as_of
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_of, event_id
    ORDER BY event_time DESC NULLS FIRST, load_date DESC,
        order_id, employee_id, event_type, remarks)
