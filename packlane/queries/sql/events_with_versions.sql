-- The event facts with the values of the versions that they point to, without the surrogate keys.
SELECT event_id, e.order_id, e.employee_id, o.customer_id, event_type, event_time,
    staff.start_date AS employee_since, role, hub_id, buyer.start_date AS customer_since, segment
FROM events_final e
JOIN orders_valid o ON o.order_id = e.order_id
ASOF LEFT JOIN dim_employees_history staff
    ON staff.employee_id = e.employee_id AND event_time::DATE >= staff.start_date
ASOF LEFT JOIN dim_customers_history buyer
    ON buyer.customer_id = o.customer_id AND event_time::DATE >= buyer.start_date
