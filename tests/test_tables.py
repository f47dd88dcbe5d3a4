from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from packlane.operators.key_sets import KeySet
from packlane.session import materialize, create_scratch_folder
from packlane.sources import files, tables
from packlane.sources.tables import DELETED, Table
from tests.building import make_df
from tests.comparing import sorted_rows
from tests.stopping import vacuum_tables

SCHEMA = "id int, value string"


@pytest.fixture
def log(spark, tmp_path):
    return Table(spark, str(tmp_path / "log"), schema=SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    table = Table(spark, str(tmp_path / "keyed"), key=["id"])
    table.replace(
        make_df(spark, SCHEMA, [(1, "a"), (2, "a"), (3, "a"), (None, "a")]), "start"
    )
    return table


def test_table_with_declared_schema_reads_as_empty_until_written(spark, log, tmp_path):
    assert not log.exists()
    assert log.read().dtypes == [("id", "int"), ("value", "string")]
    assert log.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "undeclared")).read()


def test_append_casts_columns_by_name_and_is_idempotent_per_label(spark, log):
    for _ in range(2):
        log.append(make_df(spark, "value bigint, id int", [(77, 1)]), "first")
    log.append(make_df(spark, "id int", [(2,)]), "second")
    assert sorted_rows(log.read()) == [(1, "77"), (2, None)]
    assert sorted_rows(log.written_by("second")) == [(2, None)]
    with pytest.raises(ValueError, match="valve"):
        log.append(make_df(spark, "valve string", [("typo",)]))


def test_failed_write_is_not_visible_and_can_be_retried(spark, log):
    log.append(make_df(spark, SCHEMA, [(0, "kept")]), "first")
    failing_col = (
        F.when(F.col("id") == 3, F.raise_error("lost")).otherwise("new").alias("value")
    )
    df = spark.range(1, 4, numPartitions=3).select(F.col("id").cast("int"), failing_col)
    with pytest.raises(Exception, match="lost"):
        log.append(df, "second")
    assert sorted_rows(log.read()) == [(0, "kept")] and not log.has("second")

    log.append(df.filter("id < 3"), "second")
    assert sorted_rows(log.read()) == [(0, "kept"), (1, "new"), (2, "new")]
    assert [Path(folder).name for folder in log.unused_folders()] == [
        "00000002-append-second"
    ]


def test_readers_keep_snapshot_when_table_is_overwritten_from_itself(keyed):
    snapshot = keyed.read()
    keyed.replace(snapshot.filter("id = 1"))
    assert (snapshot.count(), keyed.read().count()) == (4, 1)
    assert keyed.labels() == []


def test_upsert_updates_inserts_and_deletes_rows(spark, keyed):
    changes = [(1, "b", False), (2, "b", True), (4, "b", False), (None, "b", False)]
    keyed.upsert(make_df(spark, f"{SCHEMA}, {DELETED} boolean", changes))
    restated_keys = KeySet(make_df(spark, "id int", [(2,), (3,), (4,)]), at_most=3)
    keyed.restate(
        restated_keys, make_df(spark, SCHEMA, [(2, "c"), (3, "a")]), "restated"
    )
    assert sorted_rows(keyed.written_by("restated").select("id", DELETED)) == [
        (2, False),
        (4, True),
    ]

    reopened = Table(spark, keyed.path, keyed.key)
    assert sorted_rows(reopened.read()) == [(1, "b"), (2, "c"), (3, "a"), (None, "b")]
    key_filter = KeySet(
        make_df(spark, "id int", [(4,), (None,)]), at_most=2, span=(4, 4)
    )
    value_filter = KeySet(make_df(spark, "value string", [("a",)]), at_most=1)
    assert sorted_rows(reopened.read(key_filter)) == [(None, "b")]
    assert sorted_rows(reopened.read(value_filter)) == [(3, "a")]
    assert sorted_rows(reopened.written_after(2).select("id", DELETED)) == [
        (2, False),
        (4, True),
    ]


def test_compaction_preserves_rows_and_labels(spark, keyed, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_BEFORE_COMPACTION", 2)
    for value in "bcdb":
        keyed.upsert(make_df(spark, SCHEMA, [(1, value)]), f"load-{value}")
    assert sorted_rows(keyed.read()) == [(1, "d"), (2, "a"), (3, "a"), (None, "a")]
    assert keyed.labels() == ["start", "load-b", "load-c", "load-d"]
    assert len(keyed.unused_folders()) == 3


def test_readers_never_open_unused_folders(spark, keyed):
    for value in "bc":
        keyed.upsert(make_df(spark, SCHEMA, [(1, value)]))
    keyed.compact()
    scanned_folders = {Path(file).parent.name for file in keyed.read().inputFiles()}
    assert scanned_folders == {"00000004-compact-"}
    assert [Path(folder).name[:8] for folder in keyed.unused_folders()] == [
        "00000001",
        "00000002",
    ]


def test_changes_since_version_are_unavailable_after_overwrite_or_vacuum(spark, keyed):
    for value in "bc":
        keyed.upsert(make_df(spark, SCHEMA, [(1, value)]))
    keyed.compact()
    assert keyed.version() == 3
    assert sorted_rows(keyed.written_after(1).select("value")) == [("b",), ("c",)]
    assert keyed.written_after(0) is None
    vacuum_tables(keyed)
    assert keyed.written_after(1) is None
    assert keyed.version() == 3 and keyed.written_after(3).isEmpty()


def test_append_only_table_can_be_compacted_into_one_folder(spark, log):
    for number in range(3):
        log.append(make_df(spark, SCHEMA, [(number, "a")]), f"run-{number}")
    log.compact()
    vacuum_tables(log)
    assert files.list_folder(spark, log.path) == [
        "00000003-append-run-2",
        "00000004-compact-",
    ]
    assert sorted_rows(Table(spark, log.path).read()) == [
        (number, "a") for number in range(3)
    ]


def test_list_folder_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "a, {b} %41 é"
    names = [",", "plain", "x,y}"]
    assert files.list_folder(spark, str(folder)) == []
    folder.mkdir()
    assert files.list_folder(spark, str(folder)) == []
    for name in names:
        (folder / name).mkdir()
    assert files.list_folder(spark, f"{folder}/") == names


def test_label_with_path_traversal_is_rejected(spark, log):
    with pytest.raises(ValueError, match="label"):
        log.append(log.empty(), "../elsewhere")


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert df.count() == 5
    assert all(checkpoint_dir.removeprefix("file:") in file for file in df.inputFiles())


def test_local_session_does_not_require_checkpoint_dir(spark):
    local_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=local_context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert Path(create_scratch_folder(session)).is_dir()


def test_cluster_session_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
