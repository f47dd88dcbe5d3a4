WITH tallies AS (
    SELECT file_name, f.target_table,
        count(*) FILTER (is_data) AS rows_parsed, count(error_type) AS errors_seen
    FROM staged_fields f LEFT JOIN ingest_rejects USING (file_name, record_no)
    GROUP BY ALL
)
SELECT file_name, target_table,
    CASE WHEN target_table IS NULL THEN 'IGNORED'
        WHEN errors_seen > 0 THEN 'LOAD_FAILED' ELSE 'LOADED' END AS status,
    rows_parsed, errors_seen, if(errors_seen = 0, rows_parsed, 0) AS rows_loaded
FROM tallies
