from __future__ import annotations

import os
from functools import partial

import pytest

from packlane import cli
from tests.building import at

# Synthetic CSV batches, without header rows.
FIRST_LOAD = {
    "customers": ["1,Ona,ona@test.example,5550,Alder,North,Retail,01-01-2020"],
    "employees": ["1,Ivo,picker,01-01-2024 08:00,01-01-2024 16:00,7,01-01-2020,active"],
    "orders": [f"{key},1,01-01-2024,03-01-2024,10.00,1,web,0,placed" for key in (1, 2)],
    "events": ["1,1,1,ship,2024-01-02 09:00:00,"],
}
SECOND_LOAD = {
    "customers": ["1,Ona,ona@test.example,5550,Alder,North,Trade,02-01-2020"],
    "orders": ["3,1,02-01-2024,01-01-2024,10.00,1,web,0,placed"],
    "events": ["2,2,1,ship,2024-01-02 09:30:00,"],
}


@pytest.fixture
def run(spark, warehouse, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(["--warehouse", warehouse.root, *map(str, args)])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def write_stage_files(output_dir, tables, uploaded_at):
    output_dir.mkdir(parents=True)
    for name, records in tables.items():
        path = output_dir / f"{name}_master.csv"
        path.write_text("\n".join(["header", *records]))
        os.utime(path, (uploaded_at.timestamp(),) * 2)


def test_end_to_end_from_csv_files_to_kpis(run, tmp_path):
    stage_dir = tmp_path / "stage"
    grants_path = tmp_path / "grants.csv"
    run_sql = partial(run, "sql", "--role", "ANALYST")
    write_stage_files(stage_dir / "first", FIRST_LOAD, at(5, 12))
    assert "|orders_clean|2|" in run(
        "build", stage_dir, "--run-time", "2024-01-05T13:00"
    )
    assert "|50.0|" in run_sql("SELECT * FROM kpi_sla_score")

    write_stage_files(stage_dir / "second", SECOND_LOAD, at(6, 12))
    assert run("load", stage_dir).count("LOADED") == 3
    for run_time in ("2024-01-06T13:00", "2024-01-06T14:00"):
        run("refresh", "--run-time", run_time)
        run("revalidate", "--run-time", run_time)
    assert "|100.0|2|1|" in run_sql(
        "SELECT *, (SELECT count(*) FROM data_lineage), (SELECT count(*) FROM exception_log) "
        "FROM kpi_sla_score"
    )
    assert run("facts").count("ONTIME") == 2
    assert "|ship|2|1.0|1|" in run("report", "paths", "--output", tmp_path / "paths")
    assert "COMPLETED" in run("detect")
    assert "|100.0|" in run("publish")

    grants_path.write_text("role_name,hub_id\nANALYST,7\n")
    run("grant", grants_path)
    assert "|7|2024-01-0209:00:00|2|" in run_sql("TABLE kpi_throughput_rate")
    assert "|7|1|2|" in run("report", "hubs", "--role", "ANALYST")
    assert "|7|" not in run("report", "hubs")
    history = run_sql("SELECT email, segment, current_flag FROM dim_customers")
    assert (
        "|masked@email.com|Retail|N|" in history
        and "|masked@email.com|Trade|Y|" in history
    )
