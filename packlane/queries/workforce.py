"""Hub and employee KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packlane.model import EMPLOYEES, ORDERS
from packlane.operators.ranking import preview
from packlane.reports import workforce
from packlane.session import materialize
from packlane.sources.raw_folder import RawFolder


def _read_employees_and_scans(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    folder = RawFolder(spark, data_dir)
    return (
        folder.clean(EMPLOYEES, "role", "shift_start", "shift_end", "hub_id"),
        folder.scans(),
    )


def kpi_throughput_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hub and hour."""
    return workforce.hourly_throughput(*_read_employees_and_scans(spark, data_dir))


def kpi_employee_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events per shift hour for each employee."""
    return workforce.employee_productivity(*_read_employees_and_scans(spark, data_dir))


def preview_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of hourly throughput, ordered by hub and hour."""
    return preview(kpi_throughput_rate(spark, data_dir), ["hub_id", "event_hour"])


def preview_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of employee productivity, ordered by employee ID."""
    return preview(kpi_employee_productivity(spark, data_dir), ["employee_id"])


def top_employees_per_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most productive employees per hub and job role."""
    return workforce.top_employees(*_read_employees_and_scans(spark, data_dir))


def first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each packer's orders that passed QC on the first attempt."""
    return workforce.first_pass_yield(*_read_employees_and_scans(spark, data_dir))


def hub_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hubs on headcount, volume, failed quality checks and on-time shipments."""
    orders = RawFolder(spark, data_dir).clean(ORDERS, "promised_ship_date")
    return workforce.hub_scorecard(*_read_employees_and_scans(spark, data_dir), orders)


def hub_work_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders waiting after each process step, per hub and hour."""
    folder = RawFolder(spark, data_dir)
    employees = folder.clean(EMPLOYEES, "hub_id")
    return workforce.work_in_progress(employees, materialize(folder.final_scans()))


def approx_orders_per_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct order counts per hub, weekly and overall."""
    return workforce.distinct_orders_by_hub(*_read_employees_and_scans(spark, data_dir))
