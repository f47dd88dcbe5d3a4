WITH logged AS (
    SELECT *, min(as_of) OVER (PARTITION BY anomaly_type, id) AS first_run
    FROM anomaly_runs LEFT JOIN anomalies_by_load USING (as_of, anomaly_type)
)
SELECT as_of AS run_date, anomaly_type, count(hit) AS rows_appended,
    count(DISTINCT id) FILTER (as_of = first_run) AS new_ids,
    (sum(count(hit)) OVER (PARTITION BY anomaly_type ORDER BY as_of))::BIGINT AS log_rows
FROM logged GROUP BY as_of, anomaly_type
