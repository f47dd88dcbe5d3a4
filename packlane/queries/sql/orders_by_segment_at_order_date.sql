SELECT date_trunc('month', order_date)::DATE AS order_month,
    v.customer_id IS NOT NULL AS has_version, segment,
    count(*) AS order_count, count(DISTINCT o.customer_id) AS customer_count,
    sum(order_value)::DECIMAL(20,2) AS total_value
FROM orders_clean o
LEFT JOIN dim_customers_history v ON v.customer_id = o.customer_id
    AND start_date <= order_date AND order_date < coalesce(end_date, 'infinity')
GROUP BY ALL
