SELECT *, count(*) OVER (PARTITION BY order_id) = 2 AS is_update
FROM (
    SELECT *, 'DELETE' AS action FROM (FROM sla_status_at_mid_period EXCEPT FROM vw_sla_status)
    UNION ALL
    SELECT *, 'INSERT' FROM (FROM vw_sla_status EXCEPT FROM sla_status_at_mid_period)
)
