"""Deduplicate and validate raw rows, and assign a rejection reason to those that fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlane.functions.times import start_of_day
from packlane.model import EVENTS, ORDERS, Entity
from packlane.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from packlane.operators.versions import get_latest_records
from packlane.session import materialize

_ORDER_DATE = "_order_date"


def clean(raw: DataFrame, entity: Entity, *, by_calendar: bool = False) -> DataFrame:
    """Return the latest record for each key, if it passes the entity's quality rules.

    Rules run after deduplication: an invalid update removes its key, with no fallback to an older
    version.
    """
    latest = get_latest_records(raw, entity, by_calendar=by_calendar)
    return latest.filter(entity.is_clean()).select(*entity.columns)


def valid_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the orders whose customer exists."""
    return lookup_join(
        orders, customers.select("customer_id"), "customer_id", "left_semi"
    )


def valid_events(
    events: DataFrame, orders: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return the events whose employee exists and whose order is among the valid ``orders``.

    The order date is added as a hidden column, so :func:`filter_valid_event_times` needs no join.
    """
    with_employee = lookup_join(
        events, employees.select("employee_id"), "employee_id", "left_semi"
    )
    return lookup_join(with_employee, _order_dates(orders), "order_id")


def filter_valid_event_times(events: DataFrame) -> DataFrame:
    """Keep the :func:`valid_events` whose event time is non-null and not before the order date."""
    return events.filter(_has_valid_event_time()).drop(_ORDER_DATE)


def valid_stored_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute :func:`valid_orders` for tables that are cheap to scan twice, shuffling only ids."""
    return (
        _with_is_known(orders, customers, "customer_id")
        .filter("is_known")
        .drop("is_known")
    )


def valid_stored_events(
    events: DataFrame, orders: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute :func:`valid_events` for tables that are cheap to scan twice.

    Invalid foreign keys are found from the ids alone. As long as they fit in a broadcast, the
    events are not shuffled. An order's date is attached only if one of its events precedes it.
    """
    return (
        _with_reference_checks(events, orders, employees)
        .filter("is_known")
        .drop("is_known")
    )


def with_is_final(
    events: DataFrame, orders: DataFrame, employees: DataFrame
) -> DataFrame:
    """Add ``is_final``: whether an event is in :func:`valid_stored_events` and has a valid time."""
    is_final = (F.col("is_known") & _has_valid_event_time()).alias("is_final")
    return _with_reference_checks(events, orders, employees).select(
        *events.columns, is_final
    )


def _with_reference_checks(
    events: DataFrame, orders: DataFrame, employees: DataFrame
) -> DataFrame:
    first_event_dates = events.groupBy("order_id").agg(
        F.expr("min(date(event_time)) AS first_day")
    )
    flagged_orders = materialize(
        first_event_dates.join(_order_dates(orders), "order_id", "left")
        .filter(f"{_ORDER_DATE} IS NULL OR first_day < {_ORDER_DATE}")
        .selectExpr("order_id", _ORDER_DATE, f"{_ORDER_DATE} IS NULL AS lacks_order")
    )
    with_employee_flag = _with_is_known(events, employees, "employee_id")
    joined = lookup_join(
        with_employee_flag,
        broadcast_if_small(flagged_orders, flagged_orders.count()),
        "order_id",
        "left",
    )
    is_known = F.expr("is_known AND order_id IS NOT NULL AND lacks_order IS NOT TRUE")
    return joined.select(*events.columns, _ORDER_DATE, is_known.alias("is_known"))


def _with_is_known(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Add ``is_known``: whether ``key`` exists in ``reference_df``, where it must be unique."""
    ids = reference_df.select(key)
    if fits_broadcast(ids.count()):
        lookup = F.broadcast(ids.withColumn("is_known", F.lit(True)))
        default = F.lit(False)
    else:
        orphan_keys = materialize(df.select(key).distinct().join(ids, key, "left_anti"))
        lookup = broadcast_if_small(
            orphan_keys.withColumn("is_known", F.lit(False)), orphan_keys.count()
        )
        default = F.isnotnull(key)
    joined = lookup_join(df, lookup, key, "left")
    return joined.withColumn("is_known", F.coalesce("is_known", default))


def rejected_orders(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the latest order records that fail a check, with the first failure as ``reason``."""
    customer_lookup = customers.select("customer_id", F.lit(True).alias("has_customer"))
    reason = F.coalesce(
        ORDERS.broken_rule(), F.when(F.isnull("has_customer"), "MISSING_CUSTOMER")
    )
    joined = lookup_join(latest, customer_lookup, "customer_id", "left")
    return joined.select(*ORDERS.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def rejected_events(
    latest: DataFrame, orders: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return the latest event records that fail a check, with the first failure as ``reason``."""
    reason = F.coalesce(EVENTS.broken_rule(), "reason").alias("reason")
    with_reason = with_rejection_reason(latest, orders, employees)
    return with_reason.select(*EVENTS.columns, reason).filter("reason IS NOT NULL")


def with_rejection_reason(
    events: DataFrame, orders: DataFrame, employees: DataFrame
) -> DataFrame:
    """Add ``reason``: the first foreign key or event time check that fails, or null if all pass."""
    employee_lookup = employees.select("employee_id", F.lit(True).alias("has_employee"))
    reason = (
        F.when(F.isnull(_ORDER_DATE), "UNKNOWN_ORDER")
        .when(F.isnull("has_employee"), "UNKNOWN_EMPLOYEE")
        .when(F.isnull("event_time"), "NO_TIME")
        .when(_precedes_order(), "BEFORE_ORDER")
    )
    joined = lookup_join(events, employee_lookup, "employee_id", "left")
    joined = lookup_join(joined, _order_dates(orders), "order_id", "left")
    return joined.select(*events.columns, reason.alias("reason"))


def _order_dates(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", F.col("order_date").alias(_ORDER_DATE))


def _precedes_order() -> Column:
    return F.col("event_time") < start_of_day(F.col(_ORDER_DATE))


def _has_valid_event_time() -> Column:
    return F.coalesce(~_precedes_order(), F.isnotnull("event_time"))
