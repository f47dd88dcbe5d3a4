SELECT o.*, ship_time, sla_status,
    CASE WHEN ship_time >= order_date THEN epoch(ship_time - order_date::TIMESTAMP) / 3600 END
        AS lead_hours
FROM orders_clean o JOIN vw_sla_status s ON o.order_id IS NOT DISTINCT FROM s.order_id
