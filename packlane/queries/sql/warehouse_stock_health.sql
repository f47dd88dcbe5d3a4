SELECT warehouse_id, category, count(*) AS positions,
    sum(on_hand_qty)::BIGINT AS on_hand_units,
    sum(reserved_qty)::BIGINT AS reserved_units,
    count(*) FILTER (on_hand_qty = 0) AS empty_positions,
    sum(greatest(reserved_qty - on_hand_qty, 0))::BIGINT AS short_units,
    floor(10000 * count(*) FILTER (reserved_qty <= on_hand_qty) / count(*) + 0.5) / 100
        AS availability_score
FROM inventory_clean GROUP BY ALL
