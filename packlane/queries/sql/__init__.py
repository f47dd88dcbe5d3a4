"""DuckDB SQL reference implementations of the queries, used for expected results in tests.

Each file contains one SELECT and may reference other files by name. The SQL favors clear
correctness over performance: for example, historical states are recomputed for every load.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from importlib.resources import files

from packlane.model import ENTITIES

# Columns with no single expected value. The reference SQL omits surrogate keys and predictions,
# and returns exact values for approximate aggregates.
NONDETERMINISTIC_COLUMNS = {
    "dim_customers_init": ("customer_sk",),
    "dim_customers_history": ("customer_sk",),
    "dim_customers_masked": ("customer_sk",),
    "scd2_apply_customers": ("customer_sk",),
    "scd2_customers_from_feed": ("customer_sk",),
    "scd2_merge_customers": ("customer_sk",),
    "scd2_merge_customers_cdc": ("customer_sk",),
    "scd2_merge_segment_only": ("customer_sk",),
    "scd2_new_versions": ("customer_sk",),
    "dim_employees_init": ("employee_sk",),
    "dim_employees_history": ("employee_sk",),
    "scd2_apply_employees": ("employee_sk",),
    "scd2_merge_employees": ("employee_sk",),
    "approx_orders_per_hub": ("orders_estimate",),
    "approx_raw_profile": ("distinct_estimate",),
    "approx_ship_lead_percentiles": ("p50_hours", "p90_hours", "p99_hours"),
    "hub_throughput_forecast": ("forecast_events",),
    "late_shipment_risk": ("risk",),
    "ship_lead_time_estimate": ("predicted_hours",),
}

# Queries whose raw tables are loaded from the staged files.
_STAGE_QUERIES = ("elt_full_run",)

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def statement(
    name: str,
    raw_rows: str = "",
    given: Mapping[str, str] | None = None,
    renamed: Mapping[str, str] | None = None,
) -> str:
    """Build the named file's SELECT, with its dependencies as common table expressions.

    ``raw_rows`` is a SELECT template over ``{raw}`` that replaces each raw table. ``given`` maps
    file names to SELECTs that override them. ``renamed`` replaces names in the named file only.
    """
    queries = {**_load_sql_files(), **(given or {})}
    for old, new in (renamed or {}).items():
        queries[name] = queries[name].replace(old, new)
    if name in _STAGE_QUERIES:
        queries |= {
            entity.raw_table: f"FROM staged_{entity.name}" for entity in ENTITIES
        }
    elif raw_rows:
        queries |= {
            e.raw_table: raw_rows.format(raw=f"main.{e.raw_table}") for e in ENTITIES
        }
    cte_names: list[str] = []

    def add_cte(table: str) -> None:
        if table in queries and table not in cte_names:
            for dependency in _TABLE_NAME.findall(queries[table]):
                add_cte(dependency)
            cte_names.append(table)

    add_cte(name)
    ctes = ",\n".join(f"{table} AS (\n{queries[table]})" for table in cte_names)
    return f"WITH {ctes}\nSELECT * FROM {name}"
