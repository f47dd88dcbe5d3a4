"""Test loading CSV files from disk into raw tables. Malformed files are deliberately corrupted."""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import pytest

from packlane.model import EVENTS
from packlane.plans.bronze import load_stage, load_summary
from packlane.sources import stage as stages
from packlane.sources.csv_records import bad_records, list_files
from packlane.sources.raw_folder import RawFolder
from packlane.sources.stage import FileStage
from packlane.streaming.ingest import start_ingest
from tests.building import at, settings
from tests.comparing import assert_same_rows, sorted_rows
from tests.stopping import Stopped, fail_before_commit


@pytest.fixture
def stage(spark, tmp_path):
    (tmp_path / "in box").mkdir()
    return FileStage(spark, str(tmp_path / "in box"))


def write_stage_file(stage, name, *records, line_end="\n"):
    path = Path(stage.location) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(record + line_end for record in records).encode())


def scan(number, remarks=""):
    return f"{number},1,1,pick,2024-01-01 09:00:00,{remarks}"


ORDER = "1,1,01-01-2024,03-01-2024,9.995,1,web,0,placed"


def test_records_round_trip_through_staged_files(spark, data_root, stage):
    records_df = RawFolder(spark, str(data_root / "sf0.01")).stage().records()
    for name, rows in itertools.groupby(
        sorted_rows(records_df), key=lambda row: row[0]
    ):
        write_stage_file(stage, name, *(text for _, _, text, _ in rows))
    assert_same_rows(stage.records(), records_df, ignoring=["staged_at"])
    for name, size, *_ in sorted_rows(list_files(records_df)):
        assert size == (Path(stage.location) / name).stat().st_size


def test_file_is_read_in_parallel_when_records_span_input_splits(spark, stage):
    rng = random.Random(11)
    fragments = ["\n", "\n", ",", '""', "x" * 30, "é"]
    records = [
        (
            rng.choice(['stray " quote', "", "plain"])
            if rng.random() < 0.3
            else ",".join(
                '"' + "".join(rng.choices(fragments, k=size)) + '"' for size in (2, 30)
            )
        )
        for _ in range(60)
    ]
    write_stage_file(stage, "a+b %41/ü.csv", *records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert stage.content().rdd.getNumPartitions() > 50
        actual = sorted_rows(stage.records().drop("staged_at"))
    assert actual == [
        ("a+b %41/ü.csv", n, text) for n, text in enumerate(records, start=1)
    ]


def test_crlf_is_preserved_only_inside_quotes(warehouse, stage):
    write_stage_file(
        stage,
        EVENTS.file_suffix,
        "header",
        scan(1),
        scan(2, '"a\r\nb"'),
        line_end="\r\n",
    )
    load_stage(warehouse, stage, only=EVENTS)
    loaded_df = warehouse.read("raw_events").select("event_id", "event_time", "remarks")
    assert sorted_rows(loaded_df) == [(1, at(1, 9), None), (2, at(1, 9), "a\r\nb")]


def test_bad_records_report_first_error(stage):
    records = [
        scan(1),
        "x,y,1,pick,,",
        scan(3) + ",",
        "4,1,1,pick,01-01-2024,",
        scan(5, '"cut'),
    ]
    write_stage_file(stage, EVENTS.file_suffix, "only,two", *records)
    errors_df = bad_records(stage.records()).select(
        "record_no", "error_type", "column_name"
    )
    assert sorted_rows(errors_df) == [
        (3, "BAD_VALUE", "event_id"),
        (4, "BAD_SHAPE", None),
        (5, "BAD_VALUE", "event_time"),
        (6, "BAD_SHAPE", None),
    ]


def test_file_loads_are_atomic_and_idempotent_and_retry_corrected_files(
    warehouse, stage
):
    write_stage_file(stage, "1/events_master.csv", "header", scan(1), scan(1))
    write_stage_file(stage, "2/events_master.csv", "header", scan(2), scan("two"))
    write_stage_file(stage, "2/orders_master.csv", "header")
    write_stage_file(stage, "2/notes.txt", "anything", "at all")
    assert sorted_rows(load_stage(warehouse, stage)) == [
        ("1/events_master.csv", "raw_events", "LOADED", 2, 0, 2),
        ("2/events_master.csv", "raw_events", "LOAD_FAILED", 2, 1, 0),
        ("2/notes.txt", None, "IGNORED", 0, 0, 0),
        ("2/orders_master.csv", "raw_orders", "LOADED", 0, 0, 0),
    ]
    write_stage_file(stage, "2/events_master.csv", "header", scan(2))
    assert sorted_rows(load_stage(warehouse, stage).select("file_name", "status")) == [
        ("2/events_master.csv", "LOADED"),
        ("2/notes.txt", "IGNORED"),
    ]
    assert sorted_rows(warehouse.read("raw_events").select("event_id")) == [
        (1,),
        (1,),
        (2,),
    ]
    assert ("raw_events", 2, 0, 3, 2) in sorted_rows(load_summary(warehouse))


def test_file_with_unclosed_quote_is_rejected_without_concatenating_lines(
    warehouse, stage, monkeypatch
):
    monkeypatch.setattr(stages, "MAX_UNCLOSED_BYTES", 1000)
    lines = ["header", scan(0, '"stray'), *map(scan, range(1, 100))]
    remarks = "long\n" * 400
    write_stage_file(stage, "1/events_master.csv", *lines)
    write_stage_file(stage, "2/events_master.csv", "header", scan(1, f'"{remarks}"'))
    rejected_df = stage.records().filter("file_name LIKE '1/%'").select("record_text")
    assert sorted_rows(rejected_df) == [(line,) for line in sorted(lines)]
    assert sorted_rows(load_stage(warehouse, stage).select("status")) == [
        ("LOADED",),
        ("LOAD_FAILED",),
    ]
    assert sorted_rows(warehouse.read("raw_events").select("remarks")) == [(remarks,)]


def test_empty_files_are_listed_and_loaded(warehouse, stage):
    write_stage_file(stage, "a+b %41/orders_master.csv")
    write_stage_file(stage, "ü %/events_master.csv", "header")
    expected_sizes = [("a+b %41/orders_master.csv", 0), ("ü %/events_master.csv", 7)]
    assert sorted_rows(stage.listing().dropna().drop("last_modified")) == expected_sizes
    load_results_df = load_stage(warehouse, stage)
    assert (
        sorted_rows(load_results_df.select("status", "rows_loaded"))
        == [("LOADED", 0)] * 2
    )
    assert load_stage(warehouse, stage).isEmpty()


def test_load_interrupted_between_tables_resumes_on_next_run(warehouse, stage):
    write_stage_file(stage, "1/events_master.csv", "header", scan(1))
    write_stage_file(stage, "1/orders_master.csv", "header", ORDER)
    warehouse["raw_events"].create()
    with fail_before_commit(warehouse["raw_events"]), pytest.raises(Stopped):
        load_stage(warehouse, stage)
    write_stage_file(stage, "2/events_master.csv", "header", scan(2))
    load_stage(warehouse, stage)
    assert sorted_rows(warehouse.read("raw_events").select("event_id")) == [(1,), (2,)]
    assert sorted_rows(warehouse.read("raw_orders").select("order_value")) == [(10,)]


def test_ingest_stream_loads_files_exactly_once_across_restart(warehouse, stage):
    write_stage_file(stage, "1/events_master.csv", "header", scan(1, '"two\nlines"'))
    write_stage_file(stage, "1/orders_master.csv", "header", ORDER)
    warehouse["raw_events"].create()
    with fail_before_commit(warehouse["raw_events"]), pytest.raises(
        Exception, match="Stopped"
    ):
        start_ingest(warehouse, stage).awaitTermination()
    write_stage_file(stage, "2/events_master.csv", "header", scan(2))
    write_stage_file(stage, "3/events_master.csv", "header", scan(3), "broken")
    start_ingest(warehouse, stage).awaitTermination()
    assert sorted_rows(load_summary(warehouse).filter("row_count > 0")) == [
        ("raw_events", 2, 1, 2, 2),
        ("raw_orders", 1, 0, 1, 1),
    ]
