SELECT floor(10000 * count(*) FILTER (kept) / nullif(count(order_id), 0) + 0.5) / 100
    AS sla_score_percentage
FROM (SELECT order_id, ship_time < promised_ship_date + 1 AS kept FROM vw_sla_status)
