-- A version opens with a customer's first state and, unless that has no segment, with each move.
WITH openings AS (
    FROM customer_states WHERE customer_id IS NOT NULL
    WINDOW loads AS (PARTITION BY customer_id ORDER BY as_of)
    QUALIFY row_number() OVER loads = 1 OR (
        first_value(segment) OVER loads IS NOT NULL
        AND segment <> lag(segment IGNORE NULLS) OVER loads)
)
SELECT * EXCLUDE (as_of), as_of AS start_date,
    lead(as_of) OVER (PARTITION BY customer_id ORDER BY as_of) AS end_date,
    if(end_date IS NULL, 'Y', 'N') AS current_flag
FROM openings
