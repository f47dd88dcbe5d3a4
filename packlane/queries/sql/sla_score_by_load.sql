SELECT as_of AS load_date, date_trunc('week', order_date)::DATE AS order_week,
    count(*) AS total_orders,
    count(*) FILTER (sla_status = 'ON TIME') AS on_time_orders,
    floor(10000 * on_time_orders / nullif(total_orders, 0) + 0.5) / 100 AS on_time_percentage
FROM sla_status_by_load
WHERE as_of IN (SELECT load_date FROM raw_orders UNION SELECT load_date FROM raw_events)
GROUP BY 1, 2
