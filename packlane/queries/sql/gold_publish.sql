SELECT
    (FROM kpi_sla_score) AS sla_score_percentage,
    (FROM kpi_inventory_availability) AS inventory_availability_score,
    (FROM kpi_anomaly_rate) AS anomaly_rate_percentage,
    total_orders,
    on_time_orders,
    (SELECT count(*) FROM vw_sla_status WHERE sla_status = 'LATE') AS late_orders,
    (SELECT count(*) FROM vw_missing_shipments) AS missing_shipments,
    (SELECT count(DISTINCT event_sequence) FROM vw_event_sequence) AS distinct_paths,
    (SELECT max(ship_time) FROM vw_ship_time_per_order) AS last_ship_time,
    (SELECT max(total_events) FROM vw_event_count) AS most_events_per_order,
    (SELECT max(events_per_hour) FROM kpi_throughput_rate) AS peak_events_per_hour,
    (SELECT max(productivity_index) FROM kpi_employee_productivity) AS best_productivity_index
FROM vw_sla_breakdown
