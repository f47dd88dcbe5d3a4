"""Compute named reports on demand from the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlane import access
from packlane.learning import forecast, outliers
from packlane.learning.shipping import late_shipment_risk, lead_time_estimate
from packlane.quality.anomalies import finding_ages
from packlane.quality.flow_checks import flow_faults
from packlane.quality.identity import identity_groups
from packlane.reports import flows, history, shipping, stock, workforce
from packlane.sources.warehouse import Warehouse

# Orders newer than this are scored; older ones have had time to ship and are used for training.
SETTLING_TIME = timedelta(weeks=4)
FORECAST_HISTORY = timedelta(weeks=10)


@dataclass(frozen=True)
class _ReportInputs:
    """Inputs for the report builders. Tables are read lazily, only when a report requests them."""

    warehouse: Warehouse
    today: date

    def clean(self, *entity_names: str) -> list[DataFrame]:
        return [self.warehouse.read(f"{name}_clean") for name in entity_names]

    def shipped(self) -> DataFrame:
        return shipping.with_ship_time(*self.clean("orders", "events"))


def _build_anomaly_ages_report(given: _ReportInputs) -> DataFrame:
    log_table = given.warehouse["anomaly_log"]
    return finding_ages(
        log_table.read(), log_table.greatest("created_at") or datetime.min
    )


def _build_productivity_report(given: _ReportInputs) -> DataFrame:
    productivity_df = workforce.with_productivity(*given.clean("employees", "events"))
    return productivity_df.select(
        "employee_id", "hub_id", *workforce.PRODUCTIVITY_COLUMNS
    )


def _build_sla_by_segment_report(given: _ReportInputs) -> DataFrame:
    statuses = shipping.sla_status(given.shipped())
    return shipping.sla_by_segment_and_channel(statuses, *given.clean("customers"))


def _build_orders_by_segment_report(given: _ReportInputs) -> DataFrame:
    return history.orders_by_segment(
        *given.clean("orders"), given.warehouse.read("dim_customers")
    )


def _build_daily_hub_throughput_report(given: _ReportInputs) -> DataFrame:
    employee_versions = given.warehouse.read("dim_employees")
    return history.daily_throughput_by_hub(*given.clean("events"), employee_versions)


def _build_hub_forecast_report(given: _ReportInputs) -> DataFrame:
    throughput_df = workforce.hourly_throughput(*given.clean("employees", "events"))
    yesterday = given.today - timedelta(days=1)
    return forecast.hub_forecast(
        throughput_df, given.today - FORECAST_HISTORY, yesterday
    )


REPORTS: dict[str, Callable[[_ReportInputs], DataFrame]] = {
    "overdue": lambda given: shipping.overdue_orders(
        *given.clean("orders", "events"), given.today
    ),
    "backlog": lambda given: shipping.daily_backlog(given.shipped()),
    "lead-times": lambda given: shipping.lead_time_percentiles(given.shipped()),
    "sla-by-segment": _build_sla_by_segment_report,
    "orders-by-segment": _build_orders_by_segment_report,
    "paths": lambda given: flows.path_frequencies(*given.clean("events")),
    "waits": lambda given: flows.step_waiting_times(*given.clean("events")),
    "ship-chances": lambda given: flows.step_ship_probability(*given.clean("events")),
    "flow-faults": lambda given: flow_faults(*given.clean("events")),
    "hubs": lambda given: workforce.hub_scorecard(
        *given.clean("employees", "events", "orders")
    ),
    "hub-days": _build_daily_hub_throughput_report,
    "throughput": lambda given: workforce.hourly_throughput(
        *given.clean("employees", "events")
    ),
    "productivity": _build_productivity_report,
    "work-in-progress": lambda given: workforce.work_in_progress(
        *given.clean("employees"), given.warehouse.read("events_final")
    ),
    "top-employees": lambda given: workforce.top_employees(
        *given.clean("employees", "events")
    ),
    "packer-yield": lambda given: workforce.first_pass_yield(
        *given.clean("employees", "events")
    ),
    "stock-health": lambda given: stock.stock_health(*given.clean("inventory")),
    "reorders": lambda given: stock.reorder_list(*given.clean("inventory")),
    "shortages": lambda given: stock.shortage_periods(
        given.warehouse.read("raw_inventory")
    ),
    "duplicate-customers": lambda given: identity_groups(*given.clean("customers")),
    "anomaly-ages": _build_anomaly_ages_report,
    "unusual": lambda given: outliers.score_order_outliers(
        *given.clean("orders", "events"), given.today
    ),
    "late-risk": lambda given: late_shipment_risk(
        given.shipped(), given.today - SETTLING_TIME
    ),
    "lead-estimate": lambda given: lead_time_estimate(
        given.shipped(), given.today - SETTLING_TIME
    ),
    "hub-forecast": _build_hub_forecast_report,
}


def compute_report(warehouse: Warehouse, report_name: str, today: date) -> DataFrame:
    """Compute a report without access policies, for jobs. Use :func:`serve_report` for viewers."""
    return REPORTS[report_name](_ReportInputs(warehouse, today))


def serve_report(
    warehouse: Warehouse, report_name: str, today: date, *roles: str
) -> DataFrame:
    """Return a report with access policies applied for each role, tagged by ``viewer_role``.

    In every report that reads employees, each row is derived from a single hub's employees and
    identifies that hub. Filtering the output to a role's hubs is therefore equivalent to filtering
    the input employees, so one computation serves any number of roles.
    """
    report_df = compute_report(warehouse, report_name, today)
    if "hub_id" in report_df.columns:
        return access.filter_authorized_hubs_by_role(
            report_df, warehouse.read("employee_role_map"), roles
        )
    if "email" in report_df.columns:
        return access.mask_emails_by_role(report_df, roles)
    return report_df.select(F.explode(F.lit(list(roles))).alias("viewer_role"), "*")


def viewer_roles(warehouse: Warehouse) -> list[str]:
    """Return the admin role and all roles in the role map, a small, manually maintained table."""
    mapped_roles = (
        warehouse.read("employee_role_map").select("role_name").dropna().distinct()
    )
    return sorted({access.ADMIN_ROLE, *(name for (name,) in mapped_roles.collect())})


def audit_staff_reports(
    warehouse: Warehouse, today: date, roles: Sequence[str]
) -> DataFrame:
    """Return one row per role summarizing what it can see in the four main employee reports."""
    metrics_by_report = {
        "productivity": ("1 AS employees", "productivity_index"),
        "throughput": ("events_per_hour",),
        "hubs": ("1 AS hubs", "shipped_orders"),
        "top-employees": ("1 AS places",),
    }
    report_dfs = [
        serve_report(warehouse, report_name, today, *roles).selectExpr(
            "viewer_role", *metrics
        )
        for report_name, metrics in metrics_by_report.items()
    ]
    roles_df = warehouse.spark.range(1).select(
        F.explode(F.lit(list(roles))).alias("viewer_role")
    )
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs, roles_df
    )
    return (
        metrics.groupBy("viewer_role")
        .agg(
            F.count("employees").alias("employee_count"),
            F.max("productivity_index").alias("best_productivity_index"),
            F.sum("events_per_hour").alias("event_count"),
            F.max("events_per_hour").alias("peak_events_per_hour"),
            F.count("hubs").alias("hub_count"),
            F.sum("shipped_orders").alias("shipped_orders"),
            F.count("places").alias("top_employees"),
        )
        .fillna(0, ["event_count", "shipped_orders"])
    )
