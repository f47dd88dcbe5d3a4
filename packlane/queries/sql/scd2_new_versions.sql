FROM scd2_customers_from_feed
WHERE current_flag = 'Y'
    AND customer_id IN (SELECT customer_id FROM scd2_customers_from_feed WHERE current_flag = 'N')
