-- Every day on which a table was loaded, the middle of the period, and a day after all loads.
SELECT load_date AS as_of FROM raw_customers
UNION SELECT load_date FROM raw_employees
UNION SELECT load_date FROM raw_orders
UNION SELECT load_date FROM raw_inventory
UNION SELECT load_date FROM raw_events
UNION VALUES (DATE '2024-02-12'), (DATE '9999-12-31')
