WITH held AS (
    SELECT * EXCLUDE (as_of) FROM customer_states WHERE as_of = '2024-02-12'
), fresh AS (
    SELECT * EXCLUDE (as_of) FROM customer_states WHERE as_of = '9999-12-31'
), changed AS (
    SELECT customer_id, DATE '2024-03-25' AS end_date FROM held h JOIN fresh f USING (customer_id)
    WHERE FALSE IN (
        h.segment = f.segment,
        h.city = f.city,
        h.state = f.state,
        h.email = f.email,
        h.phone = f.phone)
)
SELECT held.*, DATE '2024-02-12' AS start_date, end_date,
    if(end_date IS NULL, 'Y', 'N') AS current_flag
FROM held LEFT JOIN changed USING (customer_id)
UNION ALL
SELECT *, DATE '2024-03-25', NULL, 'Y'
FROM fresh ANTI JOIN held USING (customer_id)
