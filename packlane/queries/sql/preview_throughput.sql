FROM kpi_throughput_rate ORDER BY hub_id NULLS LAST, event_hour NULLS LAST LIMIT 10
