FROM kpi_employee_productivity ORDER BY employee_id NULLS LAST LIMIT 10
