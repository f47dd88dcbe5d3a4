WITH cells AS (
    SELECT 'raw_customers' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_employees' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_employees)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_orders' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_inventory' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_inventory)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_events' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM raw_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), delivered AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND column_name <> 'load_date'
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_estimate
FROM delivered LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
