SELECT floor(10000 * count(*) FILTER (is_covered) / nullif(count(*), 0) + 0.5) / 100
    AS inventory_availability_score
FROM (SELECT reserved_qty <= on_hand_qty AS is_covered FROM inventory_clean)
