WITH RECURSIVE contacts AS (
    SELECT customer_id, unnest([
        CASE WHEN phone > 0 THEN 'phone ' || phone END,
        CASE WHEN contains(email, '@') THEN 'email ' || translate(
            trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END
    ]) AS contact
    FROM customers_clean WHERE customer_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (contact)
), reach AS (
    SELECT customer_id, customer_id AS reached FROM contacts
    UNION
    SELECT customer_id, other FROM reach JOIN links ON reached = one
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
