-- The employees as of each load, with the columns of their dimension.
SELECT as_of, employee_id, name, role,
    CASE WHEN regexp_full_match(
            shift_start, '\d\d-\d\d-\d{4}( \d\d:\d\d)?|\d{4}-\d\d-\d\d \d\d:\d\d(:\d\d)?')
        THEN try_strptime(
            shift_start, ['%d-%m-%Y %H:%M', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%d-%m-%Y'])
    END AS shift_start,
    CASE WHEN regexp_full_match(
            shift_end, '\d\d-\d\d-\d{4}( \d\d:\d\d)?|\d{4}-\d\d-\d\d \d\d:\d\d(:\d\d)?')
        THEN try_strptime(
            shift_end, ['%d-%m-%Y %H:%M', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%d-%m-%Y'])
    END AS shift_end,
    hub_id
FROM employees_by_load
