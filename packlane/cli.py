"""Command-line interface: ``python -m packlane --warehouse ROOT <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from packlane import access
from packlane.model import CUSTOMERS, DIM_EMPLOYEES, EMPLOYEES, ENTITIES, EVENTS, ORDERS
from packlane.plans import bronze, elt, gold, logs, reporting, routine
from packlane.reports.history import event_facts, order_facts
from packlane.session import build_session
from packlane.sources.csv_records import bad_records
from packlane.sources.stage import open_stage
from packlane.sources.warehouse import Warehouse
from packlane.streaming import jobs
from packlane.streaming.ingest import start_ingest
from packlane.streaming.runner import start_jobs

STREAM_JOBS = {
    "anomalies": jobs.anomaly_detection_job(),
    "customer-segments": jobs.customer_segments(),
    "employee-history": jobs.dimension_history_job(DIM_EMPLOYEES),
    "clean-events": jobs.clean_table(EVENTS),
    "final-events": jobs.final_events(),
    "customer-changes": jobs.change_feed_job(CUSTOMERS),
    "employee-changes": jobs.change_feed_job(EMPLOYEES),
    "order-changes": jobs.change_feed_job(ORDERS),
    "event-changes": jobs.change_feed_job(EVENTS),
    "sla-status": jobs.sla_status(),
    "throughput": jobs.hourly_throughput_job(),
}


def build(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Build the whole warehouse from the stage, overwriting existing data."""
    return elt.run_from_stage(
        warehouse.spark, options.stage, warehouse.root, options.run_time
    )


def files(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """List the files in the stage."""
    return open_stage(warehouse.spark, options.stage).listing()


def validate(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Store the stage's bad records in ingest_rejects, without loading anything."""
    records = open_stage(warehouse.spark, options.stage).records()
    return warehouse.store("ingest_rejects", bad_records(records))


def load(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Append the stage's new files to the raw tables."""
    return bronze.load_stage(warehouse, open_stage(warehouse.spark, options.stage))


def cycle(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Process new loads, revalidate, append to all three logs and update the dimensions."""
    return routine.run_cycle(warehouse.spark, warehouse.root, options.run_time)


def refresh(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Merge new loads one at a time into the clean tables and dimensions, and log lineage."""
    return routine.refresh(warehouse, options.run_time)


def revalidate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Recompute the validated and quarantine tables, and log the exceptions."""
    routine.revalidate(warehouse, options.run_time)


def withdraw(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Roll back a bad load and restate the clean and validated tables without it."""
    return routine.withdraw_load(warehouse, options.load_date)


def rebuild(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Rebuild silver from the raw tables, and incrementally update the logs and dimensions."""
    raw_tables = {entity: warehouse.read(entity.raw_table) for entity in ENTITIES}
    return elt.run_from_raw(warehouse, raw_tables, options.run_time)


def detect(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the anomaly rules over the clean tables and append detected anomalies to the log."""
    print(logs.detect_in_stored(warehouse, options.run_time))


def publish(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Materialize the KPIs and order views for faster reads, and show the KPI summary."""
    gold.publish_gold(warehouse)
    return gold.get_kpi_summary(warehouse.spark)


def facts(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Write fact_events and fact_orders, which reference the dimensions, and show fact_orders."""
    event_sources = ("events_final", "orders_valid", "dim_employees", "dim_customers")
    warehouse["fact_events"].replace(event_facts(*map(warehouse.read, event_sources)))
    order_inputs = map(
        warehouse.read, ("orders_clean", "events_clean", "dim_customers")
    )
    return warehouse.store("fact_orders", order_facts(*order_inputs))


def report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Compute a report or prediction under a role's access policies, and optionally save it."""
    role_report_df = reporting.serve_report(
        warehouse, options.name, options.today, options.role
    )
    report_df = role_report_df.drop("viewer_role")
    if options.output:
        report_df.write.parquet(options.output)
        return warehouse.spark.read.parquet(options.output)
    return report_df


def grant(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Overwrite the role map from a CSV file with a header and columns role_name and hub_id."""
    reader = warehouse.spark.read.schema(warehouse["employee_role_map"].schema)
    grants = reader.csv(options.role_map, header=True, mode="FAILFAST")
    return warehouse.store("employee_role_map", grants)


def sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run a query over the tables and views under a role's access policies."""
    access.register_views(warehouse, options.role)
    return warehouse.spark.sql(options.query)


def watch(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load files into the raw tables as they land in the stage."""
    stage = open_stage(warehouse.spark, options.stage)
    start_ingest(
        warehouse, stage, minutes=None if options.once else 1
    ).awaitTermination()
    return bronze.load_summary(warehouse)


def follow(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stream from the raw tables and keep the selected jobs' target tables up to date."""
    selected = [STREAM_JOBS[name] for name in options.jobs]
    start_jobs(
        warehouse, *selected, keep_running=not options.once, as_tick=True
    ).awaitTermination()


def compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact each silver and gold table that spans multiple folders into a single folder."""
    routine.compact_tables(warehouse)


def unused(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List orphaned folders from superseded and failed writes, for a retention job."""
    for table in warehouse.tables.values():
        for folder in table.unused_folders():
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    now = jobs.utc_now().replace(microsecond=0)
    arg_specs = {
        "stage": {
            "help": "a folder of CSV files, or a table of records that ends in .parquet"
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "ISO time, by default now in UTC; repeat a stopped run's time to resume it",
        },
        "name": {"choices": reporting.REPORTS},
        "--today": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "ISO day",
        },
        "--output": {"help": "a new folder to which all rows are written as Parquet"},
        "role_map": {"help": "the CSV file"},
        "query": {"help": "Spark SQL"},
        "--role": {"default": "PUBLIC", "help": "the reader's access role"},
        "load_date": {"type": date.fromisoformat, "help": "ISO day"},
        "jobs": {"nargs": "+", "choices": STREAM_JOBS},
        "--once": {
            "action": "store_true",
            "help": "take in what is waiting, then stop",
        },
    }
    commands = {
        build: ("stage", "--run-time"),
        files: ("stage",),
        validate: ("stage",),
        load: ("stage",),
        cycle: ("--run-time",),
        refresh: ("--run-time",),
        revalidate: ("--run-time",),
        withdraw: ("load_date",),
        rebuild: ("--run-time",),
        detect: ("--run-time",),
        publish: (),
        facts: (),
        report: ("name", "--role", "--today", "--output"),
        grant: ("role_map",),
        sql: ("--role", "query"),
        watch: ("stage", "--once"),
        follow: ("jobs", "--once"),
        compact: (),
        unused: (),
    }
    parser = argparse.ArgumentParser(
        "packlane", description="Order-fulfilment ELT on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in commands.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("packlane").setLevel(logging.INFO)
    result = options.command(Warehouse(build_session(), options.warehouse), options)
    if result is not None:
        result.show(options.rows, truncate=False)
