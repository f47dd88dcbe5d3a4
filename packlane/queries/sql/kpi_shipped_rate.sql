SELECT floor(10000 * (count(o.order_id) - count(m.order_id))
    / nullif(count(o.order_id), 0) + 0.5) / 100 AS shipped_rate_percentage
FROM orders_clean o LEFT JOIN vw_missing_shipments m ON o.order_id = m.order_id
