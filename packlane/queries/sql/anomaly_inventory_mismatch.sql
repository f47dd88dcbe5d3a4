SELECT inventory_id::VARCHAR AS id, 'INVENTORY_MISMATCH' AS anomaly_type,
    'Reserved > stock' AS description
FROM inventory_clean WHERE on_hand_qty < reserved_qty
