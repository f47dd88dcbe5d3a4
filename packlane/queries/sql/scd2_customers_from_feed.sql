WITH held AS (
    SELECT * EXCLUDE (as_of) FROM customer_states WHERE as_of = '2024-02-12'
), fresh AS (
    SELECT customer_id, customer_name, email, phone, segment, city, state FROM cdc_customer_upserts
), changed AS (
    SELECT customer_id, DATE '2024-03-25' AS end_date FROM held h JOIN fresh f USING (customer_id)
    WHERE coalesce(h.phone, 0) <> coalesce(f.phone, 0)
        OR [coalesce(t, '') FOR t IN [h.customer_name, h.email, h.segment, h.city, h.state]]
        <> [coalesce(t, '') FOR t IN [f.customer_name, f.email, f.segment, f.city, f.state]]
)
SELECT held.*, DATE '2024-02-12' AS start_date, end_date,
    if(end_date IS NULL, 'Y', 'N') AS current_flag
FROM held LEFT JOIN changed USING (customer_id)
UNION ALL
SELECT *, DATE '2024-03-25', NULL, 'Y'
FROM fresh ANTI JOIN (FROM held ANTI JOIN changed USING (customer_id)) USING (customer_id)
