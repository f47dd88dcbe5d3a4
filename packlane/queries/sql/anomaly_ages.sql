SELECT anomaly_type, id::VARCHAR AS id, min(as_of) AS first_logged, max(as_of) AS last_logged,
    (last_logged - first_logged)::INT AS age_days,
    last_logged = (SELECT max(as_of) FROM anomaly_runs) AS is_open
FROM anomaly_runs JOIN anomalies_by_load USING (as_of, anomaly_type)
WHERE id IS NOT NULL
GROUP BY anomaly_type, id
