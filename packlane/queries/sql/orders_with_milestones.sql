-- The order facts, with the start of the customer's version in place of its surrogate key.
WITH milestones AS (
    SELECT order_id,
        min(event_time) FILTER (event_type = 'pick') AS pick_time,
        min(event_time) FILTER (event_type = 'pack') AS pack_time,
        min(event_time) FILTER (event_type = 'qc') AS qc_time,
        count(*) FILTER (event_type = 'qc_failed') AS failed_checks
    FROM events_clean GROUP BY order_id
)
SELECT o.*, pick_time, pack_time, qc_time, ship_time, coalesce(failed_checks, 0) AS failed_checks,
    sla_status,
    (SELECT max(start_date) FROM dim_customers_history v
     WHERE v.customer_id = o.customer_id AND start_date <= o.order_date) AS start_date
FROM orders_clean o
JOIN vw_sla_status s ON s.order_id IS NOT DISTINCT FROM o.order_id
LEFT JOIN milestones m ON m.order_id = o.order_id
