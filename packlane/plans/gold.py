"""Serve the five KPIs and six order views, computed on demand or from a materialized copy."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlane.plans.labels import state_label
from packlane.quality.anomalies import anomaly_rate
from packlane.reports import flows, shipping, stock, workforce
from packlane.session import cached, run_concurrently
from packlane.sources.tables import register_write_listener
from packlane.sources.warehouse import TABLES, Warehouse

VIEWS = tuple(name for name in TABLES if name.startswith(("kpi_", "vw_")))

_ORDERS_AND_EVENTS = ("orders_clean", "events_clean")
_EMPLOYEES_AND_EVENTS = ("employees_clean", "events_clean")


def _build_sla_status(shipped: DataFrame) -> DataFrame:
    return shipping.sla_status(shipping.ship_times(shipped))


# Shipping views are built from orders with ship times; the other views list their source tables.
_SHIPPING_VIEW_BUILDERS = {
    "vw_ship_time_per_order": shipping.ship_times,
    "vw_sla_status": _build_sla_status,
    "vw_missing_shipments": shipping.missing_shipments,
    "kpi_sla_score": lambda shipped: shipping.sla_score(_build_sla_status(shipped)),
    "vw_sla_breakdown": lambda shipped: shipping.sla_breakdown(
        _build_sla_status(shipped)
    ),
}
_TABLE_VIEW_SPECS = {
    "vw_event_sequence": (flows.event_sequences, ("events_clean",)),
    "vw_event_count": (flows.event_counts, ("events_clean",)),
    "kpi_throughput_rate": (workforce.hourly_throughput, _EMPLOYEES_AND_EVENTS),
    "kpi_employee_productivity": (
        workforce.employee_productivity,
        _EMPLOYEES_AND_EVENTS,
    ),
    "kpi_anomaly_rate": (anomaly_rate, ("orders_clean", "anomaly_log")),
    "kpi_inventory_availability": (stock.availability_score, ("inventory_clean",)),
}


def _get_source_tables(name: str) -> tuple[str, ...]:
    return (
        _ORDERS_AND_EVENTS
        if name in _SHIPPING_VIEW_BUILDERS
        else _TABLE_VIEW_SPECS[name][1]
    )


def _get_source_state_label(warehouse: Warehouse, name: str) -> str:
    return state_label(warehouse[source] for source in _get_source_tables(name))


def _read_orders_with_ship_time(warehouse: Warehouse) -> DataFrame:
    orders, events = map(warehouse.read, _ORDERS_AND_EVENTS)
    return shipping.with_ship_time(
        orders.select("order_id", "promised_ship_date"), events
    )


def _compute_view(
    warehouse: Warehouse, name: str, shipped: DataFrame | None = None
) -> DataFrame:
    if name in _SHIPPING_VIEW_BUILDERS:
        return _SHIPPING_VIEW_BUILDERS[name](
            _read_orders_with_ship_time(warehouse) if shipped is None else shipped
        )
    build_view, source_tables = _TABLE_VIEW_SPECS[name]
    return build_view(*map(warehouse.read, source_tables))


def current_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the view's materialized copy if it is up to date, otherwise recompute the view."""
    materialized_view = warehouse[name]
    is_current = materialized_view.last_label() == _get_source_state_label(
        warehouse, name
    )
    return materialized_view.read() if is_current else _compute_view(warehouse, name)


def serve_views(
    warehouse: Warehouse,
    read_view: Callable[[Warehouse, str], DataFrame] = current_view,
) -> None:
    """Register the views as temp views, refreshed whenever this process writes to their sources.

    Views are evaluated lazily. ``read_view`` may apply a role's access policies. Calling this again
    replaces the existing views and picks up writes from other processes.
    """
    refresh_lock = Lock()

    def refresh_temp_views(written_path: str | None = None) -> None:
        for name in VIEWS:
            if written_path in (
                None,
                *(warehouse[source].path for source in _get_source_tables(name)),
            ):
                with refresh_lock:
                    read_view(warehouse, name).createOrReplaceTempView(name)

    register_write_listener("views", refresh_temp_views)
    refresh_temp_views()


def publish_gold(warehouse: Warehouse) -> None:
    """Materialize all views from the current source tables and register them as temp views.

    Until the sources change, dashboards read a few precomputed rows instead of rejoining the
    events. Views whose materialized copy is up to date are skipped.
    """

    def materialize_view(name: str, shipped: DataFrame) -> None:
        warehouse[name].replace(
            _compute_view(warehouse, name, shipped),
            _get_source_state_label(warehouse, name),
        )

    with cached(_read_orders_with_ship_time(warehouse)) as shipped:
        run_concurrently(
            warehouse.spark,
            [partial(materialize_view, name, shipped) for name in VIEWS],
        )
    serve_views(warehouse)


def get_kpi_summary(spark: SparkSession) -> DataFrame:
    """Return a single row with a key metric from each view registered in this session."""
    read_view = spark.table
    is_late = F.col("sla_status") == shipping.LATE
    metric_dfs = [
        read_view("kpi_sla_score"),
        read_view("kpi_inventory_availability"),
        read_view("kpi_anomaly_rate"),
        read_view("vw_sla_breakdown"),
        read_view("vw_sla_status").agg(F.count_if(is_late).alias("late_orders")),
        read_view("vw_missing_shipments").agg(F.count("*").alias("missing_shipments")),
        read_view("vw_event_sequence").agg(
            F.count_distinct("event_sequence").alias("distinct_paths")
        ),
        read_view("vw_ship_time_per_order").agg(
            F.max("ship_time").alias("last_ship_time")
        ),
        read_view("vw_event_count").agg(
            F.max("total_events").alias("most_events_per_order")
        ),
        read_view("kpi_throughput_rate").agg(
            F.max("events_per_hour").alias("peak_events_per_hour")
        ),
        read_view("kpi_employee_productivity").agg(
            F.max("productivity_index").alias("best_productivity_index")
        ),
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))
