SELECT * EXCLUDE (as_of, is_clean),
    CASE WHEN coalesce(item_count, 0) < 1 THEN 'BAD_ITEM_COUNT'
        WHEN coalesce(order_value, -1) < 0 THEN 'BAD_VALUE'
        WHEN NOT is_clean THEN 'BAD_DATES'
        ELSE 'MISSING_CUSTOMER' END AS reason
FROM orders_by_load latest
ANTI JOIN orders_valid kept ON kept.order_id IS NOT DISTINCT FROM latest.order_id
WHERE as_of = '9999-12-31'
