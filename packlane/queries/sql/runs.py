"""Reference SQL for runs spanning several raw table states, reusing other queries per state."""

from __future__ import annotations

from datetime import date

from packlane.model import Entity
from packlane.plans.silver import TABLE_KEYS
from packlane.queries.defaults import CYCLE_DAYS, FAULTY_LOAD_DATE, MID_PERIOD, RUN_DATE
from packlane.queries.sql import statement


def as_of(name: str, day: date, raw_rows: str = "FROM {raw}") -> str:
    """Build the named statement with ``day`` as the run date."""
    return statement(name, raw_rows).replace(f"'{RUN_DATE}", f"'{day}")


def raw_loaded_through_sql(day: date) -> str:
    return f"FROM {{raw}} WHERE load_date <= '{day}'"


def change_feed_sql(entity: Entity) -> str:
    """Build the SQL for the per-load change feed of an entity's clean table."""
    renamed = {
        "orders_by_load": f"{entity.name}_by_load",
        "raw_orders": entity.raw_table,
    }
    return statement(
        "order_changes_by_load", renamed=renamed | {"order_id": entity.key[0]}
    )


def _row_counts_after_cycle_sql(day: date) -> str:
    raw_rows = "FROM {raw}" if day == CYCLE_DAYS[-1] else raw_loaded_through_sql(day)
    cycles = CYCLE_DAYS[: CYCLE_DAYS.index(day) + 1]
    cycle_inputs = [
        raw_rows if cycle == day else raw_loaded_through_sql(cycle) for cycle in cycles
    ]

    def union_cycles(name: str, predicate: str = "TRUE") -> str:
        queries = (
            as_of(name, cycle, raw_sql) for cycle, raw_sql in zip(cycles, cycle_inputs)
        )
        return " UNION ALL ".join(
            f"SELECT {n} AS cycle, * FROM ({sql}) WHERE {predicate}"
            for n, sql in enumerate(queries)
        )

    def versions_sql(entity: str, tracked: str) -> str:
        states = union_cycles(
            f"{entity}_states", f"as_of = '9999-12-31' AND {entity}_id IS NOT NULL"
        )
        previous = f"lag(({tracked})) OVER (PARTITION BY {entity}_id ORDER BY cycle)"
        return f"FROM ({states}) QUALIFY ({tracked}) IS DISTINCT FROM {previous}"

    table_queries = {name: statement(name, raw_rows) for name in TABLE_KEYS} | {
        "anomaly_log": union_cycles("detect_anomalies"),
        "exception_log": union_cycles("exception_log"),
        "data_lineage": f"FROM range({len(cycles)})",
        "dim_customers": versions_sql("customer", "segment, city, state, email, phone"),
        "dim_employees": versions_sql(
            "employee", "role, shift_start, shift_end, hub_id"
        ),
    }
    return " UNION ALL ".join(
        f"SELECT DATE '{day}' AS run_date, '{name}' AS table_name, count(*) AS row_count "
        f"FROM ({sql})"
        for name, sql in table_queries.items()
    )


def _withdrawal_changes_sql(name: str) -> str:
    after_rollback = statement(
        name, f"FROM {{raw}} WHERE load_date != '{FAULTY_LOAD_DATE}'"
    )
    key = ", ".join(TABLE_KEYS[name])
    return f"""(
        WITH old AS ({statement(name)}), new AS ({after_rollback}),
            added AS (SELECT {key} FROM new EXCEPT SELECT {key} FROM old),
            altered AS (SELECT {key} FROM (FROM new EXCEPT FROM old) EXCEPT FROM added)
        SELECT '{name}' AS table_name,
            (SELECT count(*) FROM added) AS inserted,
            (SELECT count(*) FROM altered) AS updated,
            (SELECT count(*) FROM (SELECT {key} FROM old EXCEPT SELECT {key} FROM new)) AS deleted,
            (SELECT count(*) FROM new) AS row_count
    )"""


def _kpi_snapshot_sql(name: str, log_sql: str, raw_rows: str = "FROM {raw}") -> str:
    kpi_sql = statement(
        "gold_publish", raw_rows, given={"detect_anomalies": "FROM log"}
    )
    return f"(WITH log AS ({log_sql}) SELECT '{name}' AS reading, * FROM ({kpi_sql}))"


_FIRST_RUN_SQL = as_of(
    "detect_anomalies", MID_PERIOD, raw_loaded_through_sql(MID_PERIOD)
)
_BOTH_RUNS_SQL = f"({_FIRST_RUN_SQL}) UNION ALL ({statement('detect_anomalies')})"

ROW_COUNTS_AFTER_CYCLES_SQL = " UNION ALL ".join(
    map(_row_counts_after_cycle_sql, CYCLE_DAYS)
)
WITHDRAWAL_CHANGES_SQL = " UNION ALL ".join(map(_withdrawal_changes_sql, TABLE_KEYS))
LIVE_VIEW_SNAPSHOTS_SQL = " UNION ALL ".join(
    [
        _kpi_snapshot_sql(
            "published", _FIRST_RUN_SQL, raw_loaded_through_sql(MID_PERIOD)
        ),
        _kpi_snapshot_sql("refreshed", _FIRST_RUN_SQL),
        _kpi_snapshot_sql("detected", _BOTH_RUNS_SQL),
    ]
)
