SELECT order_id::VARCHAR AS id, 'SEQUENCE_ERROR' AS anomaly_type,
    'Invalid process flow' AS description
FROM vw_event_sequence WHERE NOT regexp_matches(event_sequence, 'pick.*pack.*qc.*ship')
