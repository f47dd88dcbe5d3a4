SELECT *, TIMESTAMP '2024-03-25 00:00:00' AS created_at
FROM (
    FROM anomaly_sla_breach
    UNION ALL FROM anomaly_inventory_mismatch
    UNION ALL FROM anomaly_sequence_error
)
