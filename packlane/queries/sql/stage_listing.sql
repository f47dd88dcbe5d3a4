SELECT file_name, sum(strlen(record_text || chr(10)))::BIGINT AS size_bytes,
    count(*) AS record_count, max(staged_at) AS last_modified
FROM stage_records GROUP BY ALL
