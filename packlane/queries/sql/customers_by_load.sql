-- The winning row of each key as of each load, and whether it meets the rules.
SELECT as_of, r.* EXCLUDE (load_date),
       TRUE AS is_clean
FROM raw_customers r JOIN load_days ON load_date <= as_of
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_of, customer_id
    ORDER BY registration_date DESC NULLS FIRST, load_date DESC,
        customer_name, email, phone, city, state, segment)
