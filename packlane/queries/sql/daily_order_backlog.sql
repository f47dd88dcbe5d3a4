WITH spans AS (
    SELECT order_date AS opens,
        CASE WHEN ship_time < order_date THEN order_date ELSE ship_time::DATE END AS closes
    FROM orders_with_status
), days AS (
    SELECT opens AS report_date FROM spans UNION SELECT closes FROM spans
)
SELECT report_date,
    count(*) FILTER (opens = report_date) AS opened,
    count(*) FILTER (closes = report_date) AS closed,
    count(*) FILTER (closes IS NULL OR closes > report_date) AS backlog
FROM days JOIN spans ON opens <= report_date GROUP BY ALL
