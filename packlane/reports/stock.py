"""Stock availability and replenishment. A position is one SKU in one warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.functions.ratios import percentage
from packlane.functions.times import days_literal
from packlane.model import INVENTORY
from packlane.operators.joins import lookup_join
from packlane.operators.versions import (
    is_valid_on,
    get_load_dates,
    build_validity_history,
)


def _available_units() -> Column:
    return F.col("on_hand_qty").cast("long") - F.col("reserved_qty")


def _availability() -> Column:
    return percentage(F.count_if(_available_units() >= 0), F.count("*"))


def availability_score(inventory: DataFrame) -> DataFrame:
    """Compute the percentage of positions whose on-hand stock covers their reservations."""
    return inventory.agg(_availability().alias("inventory_availability_score"))


def stock_health(inventory: DataFrame) -> DataFrame:
    """Summarize units, out-of-stock positions and over-reservation per warehouse and category."""
    return inventory.groupBy("warehouse_id", "category").agg(
        F.count("*").alias("positions"),
        F.sum("on_hand_qty").alias("on_hand_units"),
        F.sum("reserved_qty").alias("reserved_units"),
        F.count_if(F.col("on_hand_qty") == 0).alias("empty_positions"),
        F.sum(F.greatest(-_available_units(), F.lit(0))).alias("short_units"),
        _availability().alias("availability_score"),
    )


def reorder_list(inventory: DataFrame) -> DataFrame:
    """Return positions below their reorder level, with the surplus stock in other warehouses."""
    positions = inventory.dropna(
        subset=["warehouse_id", "sku_id", "reorder_level"]
    ).select(
        "warehouse_id",
        "sku_id",
        _available_units().alias("free_qty"),
        (F.col("reorder_level") - _available_units()).alias("shortfall"),
    )
    # An understocked position has no surplus, so the SKU total only includes other warehouses.
    surplus_by_sku = (
        positions.filter("shortfall < 0")
        .groupBy("sku_id")
        .agg(
            (-F.sum("shortfall")).alias("spare_elsewhere"),
            F.min(F.struct("shortfall", "warehouse_id"))["warehouse_id"].alias(
                "best_source_id"
            ),
        )
    )
    understocked = positions.filter("shortfall > 0")
    return lookup_join(understocked, surplus_by_sku, "sku_id", "left").fillna(
        {"spare_elsewhere": 0}
    )


def shortage_periods(raw_inventory: DataFrame) -> DataFrame:
    """Find periods of consecutive loads in which a position's reservations exceeded its stock.

    Each period runs from ``start_date`` until ``end_date``; ``loads`` is its number of loads. Its
    ``outcome`` is OPEN if ongoing, COVERED if stock covered reservations again, or DROPPED if the
    position left the clean table. Window partitions hold at most one row per load.
    """
    inventory_records = raw_inventory.dropna(subset=list(INVENTORY.key))
    history = build_validity_history(
        inventory_records, INVENTORY.narrowed("reserved_qty")
    )
    position_window = Window.partitionBy(*INVENTORY.key).orderBy("valid_from")
    shortage_valid_to = F.when(_available_units() < 0, F.col("valid_to"))
    continues_shortage = (
        F.lag(shortage_valid_to).over(position_window).eqNullSafe(F.col("valid_from"))
    )
    outcome = (
        F.when(F.isnull("valid_to"), "OPEN")
        .when(
            F.lead("valid_from").over(position_window) == F.col("valid_to"), "COVERED"
        )
        .otherwise("DROPPED")
    )
    start_date = F.min("valid_from")
    end_date = F.max_by("valid_to", "valid_from")
    periods = (
        history.withColumns({"opens": ~continues_shortage, "outcome": outcome})
        .filter(_available_units() < 0)
        .withColumn("spell", F.count_if("opens").over(position_window))
        .groupBy(*INVENTORY.key, "spell")
        .agg(
            start_date.alias("start_date"),
            end_date.alias("end_date"),
            F.max(-_available_units()).alias("peak_short_units"),
            F.max_by("outcome", "valid_from").alias("outcome"),
        )
    )
    load_dates = days_literal(get_load_dates(raw_inventory))
    load_count = F.size(
        F.filter(
            load_dates,
            lambda day: is_valid_on(day, F.col("start_date"), F.col("end_date")),
        )
    )
    return periods.select(
        *INVENTORY.key,
        "start_date",
        "end_date",
        load_count.cast("long").alias("loads"),
        "peak_short_units",
        "outcome",
    )
