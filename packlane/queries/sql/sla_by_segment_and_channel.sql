SELECT segment, order_channel, priority_flag,
    count(sla_status) AS total_orders,
    count(*) FILTER (sla_status = 'ON TIME') AS on_time_orders,
    count(*) FILTER (sla_status = 'LATE') AS late_orders,
    count(*) FILTER (sla_status = 'NOT SHIPPED') AS unshipped_orders,
    floor(10000 * on_time_orders / nullif(total_orders, 0) + 0.5) / 100 AS on_time_percentage,
    coalesce(sum(order_value) FILTER (sla_status <> 'ON TIME'), 0)::DECIMAL(20,2) AS missed_value
FROM orders_with_status JOIN customers_clean USING (customer_id)
GROUP BY segment, order_channel, priority_flag
