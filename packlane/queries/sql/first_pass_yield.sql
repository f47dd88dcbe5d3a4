WITH scans AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS place
    FROM events_clean WHERE order_id IS NOT NULL AND event_time IS NOT NULL
), first_checks AS (
    SELECT pack.employee_id, test.event_type AS outcome
    FROM scans pack JOIN scans test ON pack.order_id = test.order_id AND pack.place < test.place
    WHERE pack.event_type = 'pack' AND test.event_type IN ('qc', 'qc_failed')
    QUALIFY 1 = row_number() OVER (PARTITION BY pack.order_id ORDER BY test.place, pack.place DESC)
)
SELECT employee_id, hub_id, count(*) AS checked_orders,
    count(*) FILTER (outcome = 'qc') AS passed_orders,
    ((20000 * passed_orders + checked_orders) // (2 * checked_orders)) / 100 AS yield_percentage
FROM first_checks JOIN employees_clean USING (employee_id)
GROUP BY employee_id, hub_id
