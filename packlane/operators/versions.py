"""Deduplicate raw record versions by key: currently, as of each past load, or incrementally."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.functions.times import day_literal, parse_day
from packlane.model import LOAD_DATE, Entity
from packlane.operators.ordered import position
from packlane.operators.ranking import first_per_group

IS_NEW = "_is_new"
PREVIOUS = "_previous"


def _precedence_order(entity: Entity) -> list[str]:
    return [f"{entity.recency} DESC NULLS FIRST", *_tiebreaker_order(entity)]


def _tiebreaker_order(entity: Entity) -> list[str]:
    value_order = (
        f"{name} ASC NULLS LAST" for name in entity.columns if name not in entity.key
    )
    return [f"{LOAD_DATE} DESC", *value_order]


def get_latest_records(
    raw_df: DataFrame, entity: Entity, *, by_calendar: bool = False
) -> DataFrame:
    """Return the latest record for each key, with its load date, before validation rules apply.

    Records are ranked by recency descending, nulls first. Ties are broken by latest load, then by
    smallest column values, so the result never depends on row order. Null is treated as a
    regular key.

    Dates stored as DD-MM-YYYY strings are compared as strings unless ``by_calendar`` is set, in
    which case they are compared as dates, and null or unparseable dates rank last.
    """
    versions_df = raw_df.select(*entity.columns, LOAD_DATE)
    if not by_calendar:
        return first_per_group(versions_df, entity.key, _precedence_order(entity))
    parsed_df = versions_df.withColumn("day", parse_day(F.col(entity.recency)))
    latest_first = ["day DESC NULLS LAST", *_tiebreaker_order(entity)]
    return first_per_group(parsed_df, entity.key, latest_first).drop("day")


def get_superseding_records(
    existing_df: DataFrame, incoming_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the incoming raw records that become the latest version of their key.

    ``IS_NEW`` is true if the key has no existing version. ``PREVIOUS`` holds the superseded clean
    row, or null if the key is new or its previous latest record failed validation. Rows may arrive
    in any order, and duplicates never supersede an existing record.
    """
    # Null-free key expressions let the join reuse the deduplication's shuffle and sort.
    join_keys = {f"_{name}": f"coalesce({name}, 0)" for name in entity.key}
    join_keys |= {f"_no_{name}": f"{name} IS NULL" for name in entity.key}
    join_key_exprs = [f"{expr} AS {name}" for name, expr in join_keys.items()]

    def deduplicate(df: DataFrame) -> DataFrame:
        versions_df = df.selectExpr(*entity.columns, LOAD_DATE, *join_key_exprs)
        return first_per_group(versions_df, list(join_keys), _precedence_order(entity))

    recency = position([entity.recency, LOAD_DATE])
    values = position(entity.columns)
    current_df = deduplicate(existing_df).select(
        *join_keys,
        recency.alias("held_recency"),
        values.alias("held_values"),
        entity.row_if_clean().alias(PREVIOUS),
    )
    wins_tiebreak = (recency == F.col("held_recency")) & (values < F.col("held_values"))
    return (
        deduplicate(incoming_df)
        .join(current_df, list(join_keys), "left")
        .filter(
            F.isnull("held_recency") | (recency > F.col("held_recency")) | wins_tiebreak
        )
        .selectExpr(
            *entity.columns, LOAD_DATE, f"held_recency IS NULL AS {IS_NEW}", PREVIOUS
        )
    )


def get_latest_records_by_load(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the raw records that were the latest for their key when loaded, before validation.

    Rows are first deduplicated by key and load, so each window partition has at most one row per
    load.
    """
    versions_df = raw_df.select(*entity.columns, LOAD_DATE)
    deduplicated_df = first_per_group(
        versions_df, [*entity.key, LOAD_DATE], _precedence_order(entity)
    )
    load_window = Window.partitionBy(*entity.key).orderBy(LOAD_DATE)
    recency = F.col(entity.recency)
    null_seen = F.bool_or(recency.isNull()).over(load_window)
    is_latest = recency.isNull() | (
        ~null_seen & (recency == F.max(recency).over(load_window))
    )
    return (
        deduplicated_df.withColumn("took_over", is_latest)
        .filter("took_over")
        .drop("took_over")
    )


def build_validity_history(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return every current and historical row of the clean table, with its validity interval.

    A row is valid from load date ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is
    null for current rows. The full history is computed in one pass over the raw rows.
    """
    load_window = Window.partitionBy(*entity.key).orderBy(LOAD_DATE)
    return (
        get_latest_records_by_load(raw_df, entity)
        .select(
            *entity.columns,
            F.col(LOAD_DATE).alias("valid_from"),
            F.lead(LOAD_DATE).over(load_window).alias("valid_to"),
        )
        .filter(entity.is_clean())
    )


def is_valid_on(day: Column, start: Column, end: Column) -> Column:
    """Return whether ``day`` is in the interval [``start``, ``end``); a null end is open-ended."""
    return (start <= day) & (end.isNull() | (day < end))


def as_of(history_df: DataFrame, day: date) -> DataFrame:
    """Return the clean table as of load date ``day``, from :func:`build_validity_history` output."""
    is_valid = is_valid_on(day_literal(day), F.col("valid_from"), F.col("valid_to"))
    return history_df.filter(is_valid).drop("valid_from", "valid_to")


def loaded_through(raw_df: DataFrame, day: date) -> DataFrame:
    return raw_df.filter(F.col(LOAD_DATE) <= day_literal(day))


def loaded_on(raw_df: DataFrame, day: date) -> DataFrame:
    return raw_df.filter(F.col(LOAD_DATE) == day_literal(day))


def loaded_after(raw_df: DataFrame, day: date) -> DataFrame:
    return raw_df.filter(F.col(LOAD_DATE) > day_literal(day))


def loaded_since(raw_df: DataFrame, day: date) -> DataFrame:
    return raw_df.filter(F.col(LOAD_DATE) >= day_literal(day))


def get_load_dates(*raw_dfs: DataFrame) -> list[date]:
    """Return the distinct load dates across the raw tables, in ascending order."""
    dates_df = reduce(
        DataFrame.union, (df.select(LOAD_DATE) for df in raw_dfs)
    ).distinct()
    return sorted(day for (day,) in dates_df.collect())
