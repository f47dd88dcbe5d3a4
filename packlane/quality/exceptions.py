"""Detect the two types of order exception that are reported back to upstream data providers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlane.functions.times import time_literal
from packlane.model import ORDERS
from packlane.operators.joins import lookup_join

MISSING_CUSTOMER = "MISSING_CUSTOMER"
TIMELINE_ERROR = "TIMELINE_ERROR"

# The table name and error messages written to the exception log.
LOGGED_TABLE = "ORDERS"
MESSAGES = {MISSING_CUSTOMER: "Customer not found", TIMELINE_ERROR: "Invalid date"}


def find_exceptions(
    latest: DataFrame, customers: DataFrame, run_time: datetime
) -> DataFrame:
    """Return log entries for :func:`timeline_errors` and clean orders with no matching customer.

    ``latest`` holds the latest order records before any quality rule is applied, because cleaning
    drops every order with a timeline error.
    """
    candidates = latest.filter(_is_promised_before_order() | ORDERS.is_clean())
    customer_ids = customers.select("customer_id")
    return _to_log_entries(
        lookup_join(
            candidates,
            customer_ids,
            "customer_id",
            "left_anti",
            ~_is_promised_before_order(),
        ),
        run_time,
    )


def timeline_errors(latest: DataFrame, run_time: datetime) -> DataFrame:
    """Return log entries for orders whose promised ship date precedes the order date.

    This check needs no customer lookup.
    """
    return _to_log_entries(latest.filter(_is_promised_before_order()), run_time)


def _is_promised_before_order() -> Column:
    return F.col("promised_ship_date") < F.col("order_date")


def _to_log_entries(orders: DataFrame, run_time: datetime) -> DataFrame:
    error_type = F.when(_is_promised_before_order(), TIMELINE_ERROR).otherwise(
        MISSING_CUSTOMER
    )
    messages = F.map_from_arrays(F.lit(list(MESSAGES)), F.lit(list(MESSAGES.values())))
    return orders.select(
        F.lit(LOGGED_TABLE).alias("table_name"),
        F.col("order_id").cast("string").alias("record_id"),
        error_type.alias("error_type"),
        messages[error_type].alias("error_message"),
        time_literal(run_time).alias("created_at"),
    )
