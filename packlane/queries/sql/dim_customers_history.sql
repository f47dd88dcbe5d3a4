WITH openings AS (
    FROM customer_states WHERE customer_id IS NOT NULL
    QUALIFY (segment, city, state, email, phone) IS DISTINCT FROM
        lag((segment, city, state, email, phone)) OVER (PARTITION BY customer_id ORDER BY as_of)
)
SELECT * EXCLUDE (as_of), as_of AS start_date,
    lead(as_of) OVER (PARTITION BY customer_id ORDER BY as_of) AS end_date,
    if(end_date IS NULL, 'Y', 'N') AS current_flag
FROM openings
