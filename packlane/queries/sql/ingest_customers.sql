SELECT * EXCLUDE (load_date) FROM staged_customers
