SELECT count(*) AS total_orders, count(*) FILTER (sla_status = 'ON TIME') AS on_time_orders
FROM vw_sla_status
