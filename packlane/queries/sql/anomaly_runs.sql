SELECT load_date AS as_of,
    unnest(['SLA_BREACH', 'INVENTORY_MISMATCH', 'SEQUENCE_ERROR']) AS anomaly_type
FROM (
    SELECT load_date FROM raw_orders
    UNION SELECT load_date FROM raw_inventory
    UNION SELECT load_date FROM raw_events
)
