WITH viewers AS (
    SELECT role_name AS viewer_role, list(hub_id) AS hubs
    FROM (FROM employee_role_map UNION ALL VALUES ('ACCOUNTADMIN', NULL))
    WHERE role_name IS NOT NULL GROUP BY role_name
), rated AS (
    SELECT hub_id, productivity_index
    FROM kpi_employee_productivity p JOIN employees_clean e
        ON p.employee_id IS NOT DISTINCT FROM e.employee_id
)
SELECT viewer_role,
    (SELECT count(*) FROM rated WHERE list_contains(hubs, hub_id)) AS employee_count,
    (SELECT max(productivity_index) FROM rated WHERE list_contains(hubs, hub_id))
        AS best_productivity_index,
    (SELECT coalesce(sum(events_per_hour), 0)::BIGINT FROM kpi_throughput_rate
     WHERE list_contains(hubs, hub_id)) AS event_count,
    (SELECT max(events_per_hour) FROM kpi_throughput_rate WHERE list_contains(hubs, hub_id))
        AS peak_events_per_hour,
    (SELECT count(*) FROM hub_scorecard WHERE list_contains(hubs, hub_id)) AS hub_count,
    (SELECT coalesce(sum(shipped_orders), 0)::BIGINT FROM hub_scorecard
     WHERE list_contains(hubs, hub_id)) AS shipped_orders,
    (SELECT count(*) FROM top_employees_per_hub WHERE list_contains(hubs, hub_id)) AS top_employees
FROM viewers
