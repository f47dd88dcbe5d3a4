SELECT *, count(*) OVER (PARTITION BY employee_id) = 2 AS is_update
FROM (
    SELECT *, 'DELETE' AS action FROM (FROM employees_at_mid_period EXCEPT FROM employees_clean)
    UNION ALL
    SELECT *, 'INSERT' FROM (FROM employees_clean EXCEPT FROM employees_at_mid_period)
)
