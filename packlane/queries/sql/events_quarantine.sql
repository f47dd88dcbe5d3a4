SELECT * EXCLUDE (as_of, is_clean),
    CASE WHEN NOT is_clean THEN 'BAD_TYPE'
        WHEN (order_id IN (SELECT order_id FROM orders_valid)) IS NOT TRUE THEN 'UNKNOWN_ORDER'
        WHEN (employee_id IN (SELECT employee_id FROM employees_clean)) IS NOT TRUE
            THEN 'UNKNOWN_EMPLOYEE'
        WHEN event_time IS NULL THEN 'NO_TIME'
        ELSE 'BEFORE_ORDER' END AS reason
FROM events_by_load latest
ANTI JOIN events_final kept ON kept.event_id IS NOT DISTINCT FROM latest.event_id
WHERE as_of = '9999-12-31'
