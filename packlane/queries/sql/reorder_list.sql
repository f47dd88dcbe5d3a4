WITH positions AS (
    SELECT warehouse_id, sku_id, on_hand_qty::BIGINT - reserved_qty AS free_qty,
        free_qty - reorder_level AS spare
    FROM inventory_clean WHERE warehouse_id IS NOT NULL AND sku_id IS NOT NULL
)
SELECT short.warehouse_id, short.sku_id, short.free_qty, -short.spare AS shortfall,
    coalesce(sum(other.spare), 0)::BIGINT AS spare_elsewhere,
    first(other.warehouse_id ORDER BY other.spare DESC, other.warehouse_id) AS best_source_id
FROM positions short
LEFT JOIN positions other
    ON other.sku_id = short.sku_id AND other.warehouse_id <> short.warehouse_id AND other.spare > 0
WHERE short.spare < 0
GROUP BY ALL
