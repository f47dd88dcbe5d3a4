SELECT floor(10000 * count(*) FILTER (sla_status = 'ON TIME') / nullif(count(order_id), 0) + 0.5) / 100
    AS sla_score_percentage
FROM vw_sla_status
