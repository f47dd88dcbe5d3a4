SELECT *, count(*) OVER (PARTITION BY order_id) = 2 AS is_update
FROM (
    SELECT *, 'DELETE' AS action FROM (FROM orders_at_mid_period EXCEPT FROM orders_clean)
    UNION ALL
    SELECT *, 'INSERT' FROM (FROM orders_clean EXCEPT FROM orders_at_mid_period)
)
