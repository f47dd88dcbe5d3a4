WITH held AS (
    SELECT * EXCLUDE (as_of) FROM customer_states WHERE as_of = '2024-02-12'
), fresh AS (
    SELECT * EXCLUDE (as_of) FROM customer_states
    WHERE as_of = '9999-12-31' AND customer_id IS NOT NULL
), changed AS (
    SELECT customer_id, DATE '2024-03-25' AS end_date FROM held h JOIN fresh f USING (customer_id)
    WHERE (h.segment, h.city, h.state, h.email, h.phone)
        IS DISTINCT FROM (f.segment, f.city, f.state, f.email, f.phone)
)
SELECT held.*, DATE '2024-02-12' AS start_date, end_date,
    if(end_date IS NULL, 'Y', 'N') AS current_flag
FROM held LEFT JOIN changed USING (customer_id)
UNION ALL
SELECT *, DATE '2024-03-25', NULL, 'Y'
FROM fresh ANTI JOIN (FROM held ANTI JOIN changed USING (customer_id)) USING (customer_id)
