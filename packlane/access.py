"""Role-based column masking and row-level security, applied at read time only.

Jobs read unrestricted data, so history and KPIs are built from unmasked values. The policies are
only enforced for reads through this module; direct access to the warehouse files bypasses them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlane.operators.joins import lookup_join
from packlane.plans.gold import VIEWS, current_view, serve_views
from packlane.sources.warehouse import Warehouse

# The only role that can see emails, and the placeholder shown to all other roles.
ADMIN_ROLE = "ACCOUNTADMIN"
MASKED_EMAIL = "masked@email.com"

# Rejected records are unparsed text, so they cannot be masked.
ADMIN_ONLY_TABLES = ("ingest_rejects",)


def mask_emails(df: DataFrame, role: str) -> DataFrame:
    """Mask the ``email`` column, including nulls, for all non-admin roles."""
    return df if role == ADMIN_ROLE else df.withColumn("email", F.lit(MASKED_EMAIL))


def mask_emails_by_role(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Union one copy of ``df`` per ``viewer_role``, with that role's email masking applied."""
    views = (
        mask_emails(df, role).withColumn("viewer_role", F.lit(role)) for role in roles
    )
    return reduce(DataFrame.unionByName, views).select("viewer_role", *df.columns)


def filter_authorized_hubs(df: DataFrame, role_map: DataFrame, role: str) -> DataFrame:
    """Keep rows whose ``hub_id`` is granted to ``role``. The admin role is not exempt."""
    return filter_authorized_hubs_by_role(df, role_map, [role]).drop("viewer_role")


def filter_authorized_hubs_by_role(
    df: DataFrame, role_map: DataFrame, roles: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows visible to each ``viewer_role``. Defaults to all roles in ``role_map``."""
    role_name = F.col("role_name")
    grants = role_map.filter(
        role_name.isNotNull() if roles is None else role_name.isin(*roles)
    )
    grants = grants.select(role_name.alias("viewer_role"), "hub_id").distinct()
    return lookup_join(df, grants, "hub_id").select("viewer_role", *df.columns)


def throughput_by_role(throughput: DataFrame, role_map: DataFrame) -> DataFrame:
    """Sum hourly throughput over each role's authorized hubs."""
    return (
        filter_authorized_hubs_by_role(throughput, role_map)
        .groupBy("viewer_role", "event_hour")
        .agg(
            F.sum("events_per_hour").alias("events_per_hour"),
            F.count("*").alias("active_hubs"),
        )
    )


def read_as(warehouse: Warehouse, table: str, role: str) -> DataFrame:
    """Read a warehouse table or view with the access policies for ``role`` applied.

    Policies match on column name, so they also cover raw, historical and derived tables: every
    ``email`` is masked, and every table with a ``hub_id`` is filtered to the role's hubs.
    """
    if table in ADMIN_ONLY_TABLES and role != ADMIN_ROLE:
        raise PermissionError(f"Only {ADMIN_ROLE} may read {table}.")
    df = current_view(warehouse, table) if table in VIEWS else warehouse.read(table)
    if "email" in df.columns:
        df = mask_emails(df, role)
    if "hub_id" in df.columns:
        df = filter_authorized_hubs(df, warehouse.read("employee_role_map"), role)
    if table == "kpi_employee_productivity":
        visible_employees = read_as(warehouse, "employees_clean", role).select(
            "employee_id"
        )
        df = lookup_join(df, visible_employees, "employee_id", "left_semi")
    return df


def register_views(warehouse: Warehouse, role: str) -> list[str]:
    """Register stored tables and all views as temp views, as currently visible to ``role``."""
    restricted_tables = () if role == ADMIN_ROLE else ADMIN_ONLY_TABLES
    for name in restricted_tables:
        warehouse.spark.catalog.dropTempView(name)
    existing_tables = [
        name for name, table in warehouse.tables.items() if table.exists()
    ]
    names = [
        name for name in existing_tables if name not in (*restricted_tables, *VIEWS)
    ]
    for name in names:
        read_as(warehouse, name, role).createOrReplaceTempView(name)
    serve_views(warehouse, partial(read_as, role=role))
    return [*names, *VIEWS]
