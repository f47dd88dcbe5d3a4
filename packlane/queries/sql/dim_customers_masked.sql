SELECT 'ACCOUNTADMIN' AS viewer_role, * FROM dim_customers_history
UNION ALL
SELECT 'ANALYST', * REPLACE ('masked@email.com' AS email) FROM dim_customers_history
