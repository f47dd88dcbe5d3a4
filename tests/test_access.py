from __future__ import annotations

import pytest

from packlane import access
from packlane.model import CUSTOMERS, EMPLOYEES
from packlane.sources.warehouse import Warehouse
from tests.building import make_clean_df, make_df, raw
from tests.comparing import sorted_rows


@pytest.fixture(scope="module")
def stocked(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.store("raw_customers", raw(spark, CUSTOMERS, {}, {"email": None}))
    employee_rows = (
        {"employee_id": key, "hub_id": hub}
        for key, hub in [(1, 10), (2, 20), (3, None)]
    )
    employees = warehouse.store(
        "employees_clean", make_clean_df(spark, EMPLOYEES, *employee_rows)
    )
    warehouse.store("kpi_employee_productivity", employees.select("employee_id"))
    warehouse.store(
        "ingest_rejects", make_df(spark, "record_text string", [("made up",)])
    )
    grants = [("NORTH", 10), ("NORTH", 10), ("NORTH", None), ("north", 20)]
    warehouse.store(
        "employee_role_map", make_df(spark, "role_name string, hub_id bigint", grants)
    )
    return warehouse


def test_emails_are_masked_for_non_admin_roles(stocked):
    def read_emails(role):
        return sorted_rows(
            access.read_as(stocked, "raw_customers", role).select("email")
        )

    assert read_emails("accountadmin") == [("masked@email.com",)] * 2
    assert read_emails("ACCOUNTADMIN") == [("ona@test.example",), (None,)]


@pytest.mark.parametrize("table", ["employees_clean", "kpi_employee_productivity"])
def test_roles_see_only_employees_in_granted_hubs(stocked, table):
    def read_ids(role):
        return sorted_rows(access.read_as(stocked, table, role).select("employee_id"))

    assert (read_ids("NORTH"), read_ids("north"), read_ids("ACCOUNTADMIN")) == (
        [(1,)],
        [(2,)],
        [],
    )
    assert stocked.read(table).count() == 3


def test_views_enforce_most_recently_registered_role(spark, stocked):
    assert "ingest_rejects" in access.register_views(stocked, "ACCOUNTADMIN")
    access.register_views(stocked, "NORTH")
    assert not spark.catalog.tableExists("ingest_rejects")
    assert spark.sql("SELECT * FROM raw_customers WHERE email LIKE 'ona%'").isEmpty()
    with pytest.raises(PermissionError):
        access.read_as(stocked, "ingest_rejects", "NORTH")
