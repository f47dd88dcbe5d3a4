WITH statuses AS (
    SELECT 'clean' AS basis, sla_status FROM vw_sla_status
    UNION ALL
    SELECT 'validated', CASE promised_ship_date < (
        SELECT min(event_time) FROM events_final WHERE order_id = o.order_id AND event_type = 'ship'
    ) WHEN TRUE THEN 'LATE' WHEN FALSE THEN 'ON TIME' ELSE 'NOT SHIPPED' END
    FROM orders_valid o
    UNION ALL
    VALUES ('clean', NULL), ('validated', NULL)
)
SELECT basis,
    count(sla_status) AS total_orders,
    count(*) FILTER (sla_status = 'ON TIME') AS on_time_orders,
    count(*) FILTER (sla_status = 'LATE') AS late_orders,
    count(*) FILTER (sla_status = 'NOT SHIPPED') AS unshipped_orders,
    floor(10000 * on_time_orders / nullif(total_orders, 0) + 0.5) / 100 AS on_time_percentage
FROM statuses GROUP BY basis
