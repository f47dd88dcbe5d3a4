"""Maintain the stored SCD Type 2 dimensions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlane.functions.differences import differs_beyond_blanks, differs_where_known
from packlane.functions.times import day_literal
from packlane.model import DIM_CUSTOMERS, Dimension
from packlane.operators.joins import fits_broadcast, lookup_join
from packlane.operators.key_sets import KeySet
from packlane.operators.scd2 import (
    MergePolicy,
    build_initial_versions,
    compute_history_changes,
    get_states_by_load,
    compute_merge_changes,
    get_snapshot_states,
    build_version_history,
    with_surrogate_keys,
)
from packlane.operators.versions import loaded_since
from packlane.plans.labels import (
    get_pending_loads,
    run_label,
    state_label,
    parse_source_versions,
)
from packlane.sources.tables import DELETED, NEW_KEY, Table
from packlane.sources.warehouse import Warehouse

# Each write allocates surrogate keys from its own range, which avoids looking up the maximum key.
_KEYS_PER_WRITE = 2**38

# Any change in a tracked column, including to or from null, closes a version and opens the next.
FULL_HISTORY = MergePolicy()

# A snapshot only closes rows whose known values differ; a follow-up merge adds their successors.
SNAPSHOT_MERGE = MergePolicy(differs=differs_where_known, opens_successor=False)

# The customer change feed also tracks names, and treats null, '' and 0 as equal.
CUSTOMER_FEED = MergePolicy(
    tracked=DIM_CUSTOMERS.attributes, differs=differs_beyond_blanks
)

# The frequent customer job only tracks changes from one non-null segment to another.
SEGMENT_MOVES = MergePolicy(tracked=("segment",), differs=differs_where_known)


def initialize_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    clean_df: DataFrame,
    effective_date: date,
    label: str = "",
) -> None:
    """Overwrite the dimension with one current version of each clean row."""
    warehouse[dimension.table].replace(
        build_initial_versions(clean_df, dimension, effective_date), label
    )


def merge_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    clean_df: DataFrame,
    effective_date: date,
    policy: MergePolicy = FULL_HISTORY,
    label: str = "",
) -> None:
    """Merge ``clean_df`` into the stored dimension, like one or two SQL ``MERGE`` statements.

    Closed and new versions are upserted in a single write, so the merge is atomic for readers.
    """
    table = warehouse[dimension.table]
    changes = compute_merge_changes(
        table.read(),
        clean_df,
        dimension,
        effective_date,
        policy,
        _get_max_reserved_key(table),
    )
    table.upsert(changes.withColumn(NEW_KEY, F.isnull("end_date")), label)


def _get_max_reserved_key(table: Table) -> int:
    return table.version() * _KEYS_PER_WRITE


def add_successor_versions(
    warehouse: Warehouse,
    dimension: Dimension,
    clean_df: DataFrame,
    effective_date: date,
    label: str = "",
) -> None:
    """Insert versions from ``clean_df`` for keys closed on ``effective_date`` with no successor.

    Keys that already have a current version are skipped, so this is idempotent.
    """
    is_current = F.isnull("end_date")
    is_closed_on_date = F.col("end_date") == day_literal(effective_date)
    versions = warehouse.read(dimension.table).filter(is_current | is_closed_on_date)
    keys = versions.groupBy(dimension.key).agg(
        F.bool_or(is_current).alias("has_current")
    )
    successors = lookup_join(
        clean_df, keys.filter("NOT has_current"), dimension.key, "left_semi"
    )
    merge_dimension(warehouse, dimension, successors, effective_date, label=label)


def merge_states(
    warehouse: Warehouse,
    dimension: Dimension,
    states: DataFrame,
    policy: MergePolicy = FULL_HISTORY,
    label: str = "",
    ids: KeySet | None = None,
) -> None:
    """Merge ``states``, which may span multiple days, into the stored history in a single write.

    For a small set of states, pass their ``ids`` to read only that key range of the dimension.
    """
    table = warehouse[dimension.table]
    changes = compute_history_changes(
        table.read(ids), states, dimension, policy, _get_max_reserved_key(table)
    )
    table.upsert(
        changes.withColumnsRenamed({"is_new": NEW_KEY, "is_gone": DELETED}), label
    )


def merge_snapshot(
    warehouse: Warehouse, dimension: Dimension, snapshot_date: date, label: str = ""
) -> None:
    """Merge the stored clean table into the dimension history as of ``snapshot_date``."""
    states = get_snapshot_states(
        warehouse.read(dimension.entity.clean_table), dimension, snapshot_date
    )
    merge_states(warehouse, dimension, states, label=label)


def record_changes(
    warehouse: Warehouse, dimension: Dimension, run_time: datetime
) -> None:
    """Incrementally merge the ids written since the previous run, at most once per run.

    The label stores the clean table version that a run processed. If that version is unavailable,
    or there are too many ids to broadcast, all ids are merged, as in :func:`merge_snapshot`.
    """
    table = warehouse[dimension.table]
    clean_table = warehouse[dimension.entity.clean_table]
    current_run = run_label(run_time)
    if any(label.partition("_")[0] == current_run for label in table.labels()):
        return
    last_run, _, last_state_label = table.last_label().partition("_")
    is_incremental = parse_source_versions(last_state_label) and last_run < current_run
    changed_df = (
        clean_table.written_after(*parse_source_versions(last_state_label))
        if is_incremental
        else None
    )
    ids = (
        None
        if changed_df is None
        else KeySet.measured(changed_df.select(dimension.key))
    )
    ids = ids if ids and fits_broadcast(ids.at_most) else None
    states = get_snapshot_states(clean_table.read(ids), dimension, run_time.date())
    merge_states(
        warehouse,
        dimension,
        states,
        label=f"{current_run}_{state_label([clean_table])}",
        ids=ids,
    )


def update_history(warehouse: Warehouse, dimension: Dimension, raw: DataFrame) -> None:
    """Update a dimension through the latest load in ``raw``, with one version per tracked change.

    A new dimension is backfilled in a single pass. Later updates only process the keys in the
    pending loads. Late-arriving rows dated before a key's current version take effect on that
    version's start date.
    """
    table = warehouse[dimension.table]
    if not (pending_loads := get_pending_loads(raw, table)):
        return
    label = pending_loads[max(pending_loads)]
    if table.exists():
        ids = KeySet.measured(
            loaded_since(raw, min(pending_loads)).select(dimension.key)
        )
        states = get_states_by_load(ids.pick(raw), dimension)
        merge_states(warehouse, dimension, states, label=label, ids=ids)
    else:
        table.replace(
            with_surrogate_keys(build_version_history(raw, dimension), dimension), label
        )
