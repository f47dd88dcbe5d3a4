"""Role-based column masking and row-level security, with the role in column ``viewer_role``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from packlane import access
from packlane.model import CUSTOMERS, DIM_CUSTOMERS, EMPLOYEES, EVENTS, ORDERS
from packlane.plans import reporting, silver
from packlane.plans.dimensions import update_history
from packlane.queries.cleaning import customers_clean, employees_clean
from packlane.queries.defaults import RUN_DATE
from packlane.queries.workforce import kpi_throughput_rate
from packlane.sources.raw_folder import RawFolder
from packlane.sources.warehouse import Warehouse

DEFAULT_VIEWER_ROLES = (access.ADMIN_ROLE, "ANALYST")


def customers_masked(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = DEFAULT_VIEWER_ROLES
) -> DataFrame:
    """Return the clean customers table with emails masked for non-admin roles."""
    return access.mask_emails_by_role(customers_clean(spark, data_dir), roles)


def dim_customers_masked(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = DEFAULT_VIEWER_ROLES
) -> DataFrame:
    """Return the customer dimension with emails masked by role, including historical versions."""
    warehouse = Warehouse.temporary(spark)
    update_history(warehouse, DIM_CUSTOMERS, RawFolder(spark, data_dir).raw(CUSTOMERS))
    return access.mask_emails_by_role(warehouse.read(DIM_CUSTOMERS.table), roles)


def employees_rls(
    spark: SparkSession, data_dir: str, roles: Sequence[str] | None = None
) -> DataFrame:
    """Return the employees table filtered to each role's authorized hubs (default: all roles)."""
    role_map = RawFolder(spark, data_dir).role_map()
    return access.filter_authorized_hubs_by_role(
        employees_clean(spark, data_dir), role_map, roles
    )


def throughput_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly throughput for each role's authorized hubs."""
    role_map = RawFolder(spark, data_dir).role_map()
    return access.throughput_by_role(kpi_throughput_rate(spark, data_dir), role_map)


def staff_reports_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each role's view of the employee reports under row-level security by hub."""
    folder = RawFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    silver.rebuild_all_clean(
        warehouse, {e: folder.raw(e) for e in (EVENTS, ORDERS, EMPLOYEES)}
    )
    warehouse["employee_role_map"].replace(folder.role_map())
    return reporting.audit_staff_reports(
        warehouse, RUN_DATE, reporting.viewer_roles(warehouse)
    )
