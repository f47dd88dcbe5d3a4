"""Tests that results are unchanged when shuffle output is lost and recomputed."""

from __future__ import annotations

import pytest

from packlane.queries import changes, dimensions, flows, shipping
from tests.comparing import assert_same_rows
from tests.losing import losing_shuffle_output


@pytest.mark.parametrize(
    "query",
    [
        changes.cdc_events,
        dimensions.dim_customers_history,
        flows.step_waiting_times,
        shipping.sla_score_by_load,
    ],
)
def test_lost_shuffle_output_does_not_change_results(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    expected = query(spark, data_dir).toArrow()
    with losing_shuffle_output(spark):
        actual = query(spark, data_dir).toArrow()
    assert_same_rows(actual, expected)
