-- Each percentile is given as the range in which an estimate may lie.
SELECT order_channel, count(*) AS shipped_orders,
    quantile_disc(lead_hours, [0.495, 0.505]) AS p50_hours,
    quantile_disc(lead_hours, [0.895, 0.905]) AS p90_hours,
    quantile_disc(lead_hours, [0.985, 0.995]) AS p99_hours
FROM orders_with_status WHERE lead_hours IS NOT NULL GROUP BY ALL
