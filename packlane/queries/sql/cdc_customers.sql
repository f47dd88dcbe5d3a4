SELECT *, count(*) OVER (PARTITION BY customer_id) = 2 AS is_update
FROM (
    SELECT *, 'DELETE' AS action FROM (FROM customers_at_mid_period EXCEPT FROM customers_clean)
    UNION ALL
    SELECT *, 'INSERT' FROM (FROM customers_clean EXCEPT FROM customers_at_mid_period)
)
