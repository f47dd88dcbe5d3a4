WITH loads AS (
    SELECT load_date, row_number() OVER in_turn AS load_no, lead(load_date) OVER in_turn AS next_load
    FROM (SELECT DISTINCT load_date FROM raw_inventory) WINDOW in_turn AS (ORDER BY load_date)
), shortages AS (
    SELECT *, load_no - row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY load_no) AS run
    FROM inventory_by_load JOIN loads ON as_of = load_date
    WHERE is_clean AND reserved_qty > on_hand_qty AND warehouse_id IS NOT NULL AND sku_id IS NOT NULL
), spells AS (
    SELECT warehouse_id, sku_id, min(load_date) AS start_date,
        last(next_load ORDER BY load_no) AS end_date, count(*) AS loads,
        max(reserved_qty::BIGINT - on_hand_qty) AS peak_short_units
    FROM shortages GROUP BY warehouse_id, sku_id, run
)
SELECT s.*,
    CASE WHEN end_date IS NULL THEN 'OPEN' WHEN is_clean THEN 'COVERED' ELSE 'DROPPED' END AS outcome
FROM spells s LEFT JOIN inventory_by_load i
    ON (s.warehouse_id, s.sku_id) = (i.warehouse_id, i.sku_id) AND as_of = end_date
