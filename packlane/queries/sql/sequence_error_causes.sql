WITH faults AS (
    SELECT *, [step FOR step IN ['pick', 'pack', 'qc', 'ship']
        IF NOT list_contains(string_split(event_sequence, ' -> '), step)] AS missing
    FROM vw_event_sequence
    WHERE order_id IS NOT NULL AND NOT regexp_matches(event_sequence, 'pick.*pack.*qc .*ship')
)
SELECT order_id,
    CASE WHEN list_contains(missing, 'ship') THEN 'NOT_SHIPPED'
        WHEN len(missing) > 0 THEN 'SKIPPED_STEP' ELSE 'OUT_OF_ORDER' END AS cause,
    coalesce(array_to_string(missing, ','), '') AS missing_steps,
    NOT regexp_matches(event_sequence, 'pick.*pack.*qc.*ship') AS logged
FROM faults
