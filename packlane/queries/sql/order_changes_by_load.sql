WITH loads AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS load_before
    FROM (SELECT DISTINCT load_date FROM raw_orders)
), before AS (
    SELECT load_date, o.* EXCLUDE (as_of, is_clean)
    FROM loads JOIN orders_by_load o ON as_of = load_before WHERE is_clean
), after AS (
    SELECT load_date, o.* EXCLUDE (as_of, is_clean)
    FROM loads JOIN orders_by_load o ON as_of = load_date WHERE is_clean
)
SELECT *, count(*) OVER (PARTITION BY load_date, order_id) = 2 AS is_update
FROM (
    SELECT *, 'DELETE' AS action FROM (FROM before EXCEPT FROM after)
    UNION ALL
    SELECT *, 'INSERT' FROM (FROM after EXCEPT FROM before)
)
