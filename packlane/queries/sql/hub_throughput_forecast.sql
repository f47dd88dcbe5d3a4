WITH days AS (
    SELECT hub_id, DATE '2024-03-11' + unnest(range(14))::INTEGER AS forecast_date
    FROM (
        SELECT DISTINCT hub_id FROM kpi_throughput_rate
        WHERE hub_id IS NOT NULL AND event_hour::DATE BETWEEN '2024-01-01' AND '2024-03-10'
    )
)
SELECT d.hub_id, forecast_date, coalesce(sum(events_per_hour), 0)::BIGINT AS actual_events
FROM days d
LEFT JOIN kpi_throughput_rate t ON t.hub_id = d.hub_id AND event_hour::DATE = forecast_date
GROUP BY ALL
