SELECT DISTINCT role_name AS viewer_role, staff.*
FROM employees_clean staff JOIN employee_role_map USING (hub_id)
WHERE role_name IS NOT NULL
