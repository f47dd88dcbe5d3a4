"""Inventory KPIs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packlane.model import INVENTORY
from packlane.reports import stock
from packlane.sources.raw_folder import RawFolder


def kpi_inventory_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of inventory positions with enough stock to cover reservations."""
    return stock.availability_score(
        RawFolder(spark, data_dir).clean(INVENTORY, "reserved_qty")
    )


def warehouse_stock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stock availability and over-reservation by warehouse and category."""
    return stock.stock_health(
        RawFolder(spark, data_dir).clean(INVENTORY, "reserved_qty")
    )


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List positions below their reorder level, with surplus stock available for transfer."""
    return stock.reorder_list(RawFolder(spark, data_dir).clean(INVENTORY))


def stock_shortage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when each position was over-reserved, with duration and severity."""
    return stock.shortage_periods(RawFolder(spark, data_dir).raw(INVENTORY))
