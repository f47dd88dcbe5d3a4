WITH first_ships AS (
    FROM events_clean WHERE event_type = 'ship' AND event_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id)
), facts AS (
    SELECT hub_id, TRUE AS is_staff FROM employees_clean
    UNION ALL BY NAME
    SELECT hub_id, event_type FROM events_clean JOIN employees_clean USING (employee_id)
    UNION ALL BY NAME
    SELECT hub_id, event_time <= promised_ship_date AS on_time
    FROM first_ships JOIN orders_clean USING (order_id) JOIN employees_clean USING (employee_id)
)
SELECT hub_id, count(is_staff) AS employee_count, count(event_type) AS event_count,
    floor(10000 * count(*) FILTER (event_type = 'qc_failed')
        / nullif(count(*) FILTER (event_type LIKE 'qc%'), 0) + 0.5) / 100 AS qc_fail_percentage,
    count(on_time) AS shipped_orders,
    floor(10000 * count(*) FILTER (on_time) / nullif(shipped_orders, 0) + 0.5) / 100
        AS on_time_percentage
FROM facts GROUP BY hub_id
