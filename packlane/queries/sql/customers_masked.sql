SELECT 'ACCOUNTADMIN' AS viewer_role, * FROM customers_clean
UNION ALL
SELECT 'ANALYST', * REPLACE ('masked@email.com' AS email) FROM customers_clean
