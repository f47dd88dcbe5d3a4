SELECT order_id
FROM orders_clean ANTI JOIN (FROM events_clean WHERE event_type = 'ship') USING (order_id)
