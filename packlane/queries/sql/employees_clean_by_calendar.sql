SELECT * EXCLUDE (load_date) FROM raw_employees
QUALIFY 1 = row_number() OVER (
    PARTITION BY employee_id
    ORDER BY
        CASE WHEN regexp_full_match(join_date, '\d\d-\d\d-\d{4}')
            THEN try_strptime(join_date, '%d-%m-%Y') END DESC NULLS LAST,
        load_date DESC, name, role, shift_start, shift_end, hub_id, join_date, status)
