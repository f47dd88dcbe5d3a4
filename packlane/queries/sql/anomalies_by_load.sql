SELECT as_of, 'SLA_BREACH' AS anomaly_type, order_id AS id, TRUE AS hit
FROM orders_by_load WHERE is_clean AND promised_ship_date < as_of
UNION ALL
SELECT as_of, 'INVENTORY_MISMATCH', inventory_id, TRUE
FROM inventory_by_load WHERE is_clean AND on_hand_qty < reserved_qty
UNION ALL
SELECT as_of, 'SEQUENCE_ERROR', order_id, TRUE
FROM paths_by_load WHERE NOT regexp_matches(path, 'pick.*pack.*qc.*ship')
