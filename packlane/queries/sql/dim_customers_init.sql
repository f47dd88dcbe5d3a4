SELECT * EXCLUDE (as_of),
    DATE '2024-03-25' AS start_date, NULL::DATE AS end_date, 'Y' AS current_flag
FROM customer_states WHERE as_of = '9999-12-31'
