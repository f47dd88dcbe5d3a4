"""Build the labels that act as idempotency keys, so each unit of work is written once."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import DataFrame

from packlane.model import LOAD_DATE
from packlane.sources.tables import Table

_STATE_LABEL = re.compile(r"state(-\d+)+")


def run_label(run_time: datetime) -> str:
    return f"run-{run_time.isoformat().replace(':', '')}"


def get_pending_loads(raw_df: DataFrame, table: Table) -> dict[date, str]:
    """Return the label of each load in ``raw_df`` not yet applied to ``table``, oldest first.

    A label contains the cumulative row count through its load date. It therefore covers all earlier
    loads too, and a load date becomes pending again if more rows arrive for it.
    """
    counts_by_date = dict(sorted(raw_df.groupBy(LOAD_DATE).count().collect()))
    labels = [
        f"load-{load_date}.rows-{total_rows}"
        for load_date, total_rows in zip(
            counts_by_date, accumulate(counts_by_date.values())
        )
    ]
    applied_count = next(
        (n for n in range(len(labels), 0, -1) if table.has(labels[n - 1])), 0
    )
    return dict(list(zip(counts_by_date, labels))[applied_count:])


def state_label(sources: Iterable[Table]) -> str:
    """Return the label for data derived from the current versions of ``sources``."""
    return "-".join(["state", *(str(table.version()) for table in sources)])


def parse_source_versions(label: str) -> list[int]:
    """Return the source versions in a :func:`state_label`, or an empty list for other labels."""
    return list(map(int, label.split("-")[1:])) if _STATE_LABEL.fullmatch(label) else []
