"""Type 2 slowly changing dimensions (SCD2): one row per version of a business key.

A version is valid from ``start_date`` (inclusive) to ``end_date`` (exclusive). The current version
has a null end date and ``current_flag`` 'Y'; closed versions have 'N'. A version's surrogate key
never changes, and its attributes change only if more rows arrive for its start date.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from packlane.functions.differences import differs_exactly
from packlane.functions.times import day_literal
from packlane.model import Dimension
from packlane.operators.joins import lookup_join
from packlane.operators.ranking import generate_unique_id
from packlane.operators.versions import is_valid_on, build_validity_history

CURRENT = "Y"
CLOSED = "N"


@dataclass(frozen=True)
class MergePolicy:
    """Settings for how a merge detects and applies changes.

    ``tracked`` overrides the dimension's tracked columns, and ``differs`` is a comparator from
    :mod:`packlane.functions.differences`. If ``opens_successor`` is false, the merge behaves like a
    single SQL ``MERGE``: it only closes a changed row, and the next merge inserts the new version.
    """

    tracked: tuple[str, ...] | None = None
    differs: Callable[[Column, Column, DataType], Column] = differs_exactly
    opens_successor: bool = True

    def closing_only(self) -> MergePolicy:
        return replace(self, opens_successor=False)


def _validity_columns(start: Column, end: Column | None = None) -> list[Column]:
    end = F.lit(None).cast("date") if end is None else end
    flag = F.when(end.isNull(), CURRENT).otherwise(CLOSED)
    return [
        start.alias("start_date"),
        end.alias("end_date"),
        flag.alias("current_flag"),
    ]


def with_surrogate_keys(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    surrogate_key = generate_unique_id([dimension.key, "start_date"])
    return versions_df.select(surrogate_key.alias(dimension.surrogate_key), "*")


def build_initial_versions(
    clean_df: DataFrame, dimension: Dimension, day: date
) -> DataFrame:
    """Build a new dimension with one current version per clean row, effective from ``day``."""
    versions_df = clean_df.select(
        *dimension.values(), *_validity_columns(day_literal(day))
    )
    return with_surrogate_keys(versions_df, dimension)


def get_states_by_load(raw_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each non-null key's attributes per load interval [``valid_from``, ``valid_to``)."""
    entity = dimension.entity.narrowed(*dimension.attributes)
    states_df = build_validity_history(
        raw_df.filter(F.isnotnull(dimension.key)), entity
    )
    return states_df.select(*dimension.values(), "valid_from", "valid_to")


def get_snapshot_states(
    clean_df: DataFrame, dimension: Dimension, day: date
) -> DataFrame:
    """Return states like :func:`get_states_by_load`, for a clean snapshot valid from ``day``."""
    non_null_df = clean_df.filter(F.isnotnull(dimension.key)).select(
        *dimension.values()
    )
    return non_null_df.withColumns(
        {"valid_from": day_literal(day), "valid_to": F.lit(None).cast("date")}
    )


def build_version_history(raw_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build, in one pass, the versions that merging each load in sequence would produce.

    A version opens when a key first appears and whenever a tracked value changes, using null-safe
    comparison. Rows with a null key are excluded. No surrogate keys are assigned.
    """
    load_window = Window.partitionBy(dimension.key).orderBy("valid_from")
    tracked_values = F.struct(*dimension.tracked)
    is_new_version = ~tracked_values.eqNullSafe(F.lag(tracked_values).over(load_window))
    return (
        get_states_by_load(raw_df, dimension)
        .withColumn("opens", is_new_version)
        .filter("opens")
        .withColumn("valid_to", F.lead("valid_from").over(load_window))
        .select(
            *dimension.columns,
            *_validity_columns(F.col("valid_from"), F.col("valid_to")),
        )
    )


def compute_merge_changes(
    versions_df: DataFrame,
    clean_df: DataFrame,
    dimension: Dimension,
    day: date,
    policy: MergePolicy,
    max_surrogate_key: int,
) -> DataFrame:
    """Return the versions closed or opened by merging ``clean_df`` (one row per key) on ``day``.

    Unchanged versions are omitted, so the write cost is proportional to the changes. A row with no
    current version opens one; a null key never matches a current version. Closed versions keep
    their surrogate keys, and new versions get keys above ``max_surrogate_key``.
    """
    surrogate_key = dimension.surrogate_key
    existing = F.col("held")
    # An out-of-order load must not close a version before its start date.
    effective_date = F.greatest(day_literal(day), existing["start_date"])
    source_df = clean_df.select(*dimension.values())
    current_df = versions_df.filter(F.col("current_flag") == CURRENT)
    joined_df = source_df.join(
        current_df.select(dimension.key, F.struct("*").alias("held")),
        dimension.key,
        "left",
    )

    change_conditions = [
        policy.differs(existing[name], F.col(name), source_df.schema[name].dataType)
        for name in policy.tracked or dimension.tracked
    ]
    should_close = existing.isNotNull() & reduce(or_, change_conditions)
    should_open = (
        existing.isNull() | should_close
        if policy.opens_successor
        else existing.isNull()
    )
    closed_version = F.struct(
        *(existing[name].alias(name) for name in (surrogate_key, *dimension.columns)),
        *_validity_columns(existing["start_date"], effective_date),
    )
    null_key = F.lit(None).cast("long").alias(surrogate_key)
    new_version = F.struct(
        null_key, *dimension.columns, *_validity_columns(effective_date)
    )

    changes_df = joined_df.select(
        F.inline(
            F.array(
                F.when(should_close, closed_version), F.when(should_open, new_version)
            )
        )
    )
    new_key = generate_unique_id(
        [dimension.key, "current_flag"], above=max_surrogate_key
    )
    return changes_df.filter(F.isnotnull("current_flag")).withColumn(
        surrogate_key, F.coalesce(surrogate_key, new_key)
    )


def compute_history_changes(
    versions_df: DataFrame,
    states_df: DataFrame,
    dimension: Dimension,
    policy: MergePolicy,
    max_surrogate_key: int,
) -> DataFrame:
    """Return the versions inserted, updated or deleted by applying each key's states in order.

    History before a key's current version is never rewritten, so older states take effect on that
    version's start date. A state on that date restates the version: it gets the new values, or is
    flagged ``is_gone`` if it no longer differs from the previous version. A key therefore has at
    most one version per day, and applying states is idempotent. Versions flagged ``is_new`` get
    surrogate keys above ``max_surrogate_key``.
    """
    key = dimension.key
    surrogate_key = dimension.surrogate_key

    def has_changed(old: Column, new: Column) -> Column:
        tracked_cols = policy.tracked or dimension.tracked
        comparisons = (
            (old["values"][name], new["values"][name], states_df.schema[name].dataType)
            for name in tracked_cols
        )
        return reduce(or_, (policy.differs(*args) for args in comparisons))

    def apply_state(history: Column, state: Column) -> Column:
        latest, previous = (
            F.get(history, F.size(history) - offset) for offset in (1, 2)
        )
        prior_versions = F.slice(history, 1, F.size(history) - 1)
        extended_history = F.when(
            has_changed(latest, state), F.array_append(history, state)
        ).otherwise(history)
        return (
            F.when(latest.isNull(), F.array(state))
            .when(latest["start"] < state["start"], extended_history)
            .when(latest["values"].eqNullSafe(state["values"]), history)
            .when(previous.isNotNull() & ~has_changed(previous, state), prior_versions)
            .otherwise(
                F.array_append(
                    prior_versions, latest.withField("values", state["values"])
                )
            )
        )

    def with_end_date(version: Column, index: Column) -> Column:
        return version.withField("end", F.get("followed", index + 1)["start"])

    history_df = (
        _collect_existing_and_incoming(versions_df, states_df, dimension)
        .withColumn("followed", F.aggregate("arriving", "held", apply_state))
        .withColumn("wanted", F.transform("followed", with_end_date))
    )
    deleted_expr = "filter(held, v -> NOT exists(wanted, w -> w.number <=> v.number))"
    changes_df = history_df.selectExpr(
        key,
        f"explode(map(FALSE, array_except(wanted, held), TRUE, {deleted_expr})) AS (is_gone, some)",
    ).select(key, "is_gone", F.inline("some"))
    return changes_df.select(
        F.coalesce(
            "number", generate_unique_id([key, "start", "is_gone"], max_surrogate_key)
        ).alias(surrogate_key),
        key,
        "values.*",
        *_validity_columns(F.col("start"), F.col("end")),
        F.isnull("number").alias("is_new"),
        "is_gone",
    )


def _collect_existing_and_incoming(
    versions_df: DataFrame, states_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Collect arrays of existing versions and incoming states for each key in ``states_df``.

    Elements are structs of ``start``, ``number`` (the surrogate key), ``end`` and ``values``.
    ``held`` contains the current version and the one it closed. ``arriving`` contains the states
    from the current version's start date onwards. Array sizes are bounded by the number of days.
    """
    values_expr = f"struct({', '.join(dimension.attributes)}) AS values"

    def collect_sorted(start: str, surrogate_key: str, end: str) -> Column:
        fields = (
            f"{start} AS start, {surrogate_key} AS number, {end} AS end, {values_expr}"
        )
        return F.expr(f"sort_array(collect_list(struct({fields})))")

    existing_df = versions_df.groupBy(dimension.key).agg(
        collect_sorted("start_date", dimension.surrogate_key, "end_date").alias("held"),
        F.expr("max(coalesce(end_date, start_date)) AS since"),
        F.expr("bool_or(end_date IS NULL) AS is_open"),
    )
    incoming_states = collect_sorted("valid_from", "bigint(NULL)", "valid_to").alias(
        "arriving"
    )
    applicable_states = F.expr(
        "filter(arriving, state -> (state.end <= since) IS NOT TRUE)"
    )
    return (
        states_df.groupBy(dimension.key)
        .agg(incoming_states)
        .join(existing_df, dimension.key, "left")
        .select(
            dimension.key,
            F.expr(
                "coalesce(filter(held, v -> is_open AND nvl(v.end, since) = since), array())"
            ),
            F.transform(
                applicable_states,
                lambda s: s.withField("start", F.greatest(s["start"], "since")),
            ),
        )
        .toDF(dimension.key, "held", "arriving")
    )


def join_version_as_of(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each fact to the version of its ``key`` that was valid on the date in ``date_col``."""
    is_valid = is_valid_on(F.col(date_col), F.col("start_date"), F.col("end_date"))
    return lookup_join(facts_df, versions_df, key, how, where=is_valid)
