FROM events_valid scan
WHERE event_time >= (SELECT order_date FROM orders_valid WHERE order_id = scan.order_id)
