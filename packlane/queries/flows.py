"""Order process flow queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packlane.reports import flows
from packlane.sources.raw_folder import RawFolder


def vw_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence of process steps for each order."""
    return flows.event_sequences(RawFolder(spark, data_dir).scans())


def vw_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per order to help detect missing or extra events."""
    return flows.event_counts(RawFolder(spark, data_dir).scans())


def process_path_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank distinct process paths by order count."""
    return flows.path_frequencies(RawFolder(spark, data_dir).scans())


def step_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wait times between consecutive steps to identify bottlenecks."""
    return flows.step_waiting_times(RawFolder(spark, data_dir).scans())


def step_ship_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shipment probability and expected remaining transitions for each step."""
    return flows.step_ship_probability(RawFolder(spark, data_dir).scans())
