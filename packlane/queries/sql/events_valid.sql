FROM events_clean
SEMI JOIN orders_valid USING (order_id)
SEMI JOIN employees_clean USING (employee_id)
