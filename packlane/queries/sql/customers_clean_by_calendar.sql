SELECT * EXCLUDE (load_date) FROM raw_customers
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY
        CASE WHEN regexp_full_match(registration_date, '\d\d-\d\d-\d{4}')
            THEN try_strptime(registration_date, '%d-%m-%Y') END DESC NULLS LAST,
        load_date DESC, customer_name, email, phone, city, state, segment, registration_date)
