SELECT hub_id, role,
    (row_number() OVER (PARTITION BY hub_id, role ORDER BY productivity_index DESC, employee_id))
        ::INTEGER AS place,
    employee_id, total_events, productivity_index
FROM kpi_employee_productivity JOIN employees_clean USING (employee_id)
WHERE shift_hours > 0
QUALIFY place <= 3
