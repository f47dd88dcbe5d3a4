"""Filter a large table by a set of keys, using a range filter and a semi-join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlane.operators.joins import (
    fits_broadcast,
    lookup_join_null_safe,
    max_broadcast_rows,
)
from packlane.session import materialize

MAX_PASSES = 8


@dataclass(frozen=True)
class KeyRange:
    """All keys that satisfy ``condition``, such as the range predicate of a :class:`KeySet`."""

    condition: Column

    def pick(self, df: DataFrame) -> DataFrame:
        return df.filter(self.condition)


@dataclass(frozen=True)
class KeySet:
    """Keys to filter a table by. ``keys`` may have duplicates and must match the table's types.

    ``at_most`` is an upper bound on the number of keys, taken from a row count. ``span`` is the
    (min, max) of the first key column, if known. When ids increase over time, it lets the scan
    skip older Parquet row groups.
    """

    keys: DataFrame
    at_most: int
    span: tuple[int, int] | None = None

    @classmethod
    def measured(cls, keys_df: DataFrame) -> KeySet:
        """Build a key set, computing its count and range in a single aggregation."""
        first_col = keys_df.columns[0]
        count, min_key, max_key = keys_df.agg(
            F.count("*"), F.min(first_col), F.max(first_col)
        ).first()
        return cls(keys_df, count, None if min_key is None else (min_key, max_key))

    def in_span(self) -> Column:
        """Return a predicate that covers all these keys and that Spark pushes down to the scan."""
        if not self.span:
            return F.lit(self.at_most > 0)
        first_col = F.col(self.keys.columns[0])
        return first_col.isNull() | first_col.between(*self.span)

    def found_in(self, df: DataFrame, times: int = 1) -> KeySet:
        """Keep keys found in at least ``times`` rows of ``df``, or all keys if they fit a broadcast.

        Only key columns are shuffled. When few keys match, such as when most incoming ids are new,
        the full rows can then be selected without a shuffle.
        """
        if fits_broadcast(self.at_most):
            return self
        return self._having(df, f"sum(_held) >= {times}")

    def contested_in(self, df: DataFrame) -> KeySet:
        """Return the keys that are duplicated or also occur in ``df``, shuffling only key columns."""
        return self._having(df, "count(*) > 1")

    def widened(self) -> KeySet | KeyRange:
        """Return this key set, or its whole key range if it is too large to broadcast.

        Both filter rows without a shuffle. Use this for operations that shuffle the selected rows
        anyway, and whose result is unaffected by including extra keys.
        """
        return self if fits_broadcast(self.at_most) else KeyRange(self.in_span())

    def pick(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match a key on all its columns, using null-safe equality."""
        return self._join(df.filter(self.in_span()), "left_semi")

    def pick_in_passes(self, df: DataFrame) -> DataFrame:
        """As :meth:`pick`, for distinct keys that are too many for one broadcast.

        Each pass broadcasts a share of the keys and stores the rows that it finds, so ``rows`` are
        scanned a few times and not shuffled. If that takes more than ``MAX_PASSES``, they are.
        """
        # Hashing makes batch sizes slightly uneven, so leave 20% headroom.
        num_passes = ceil(self.at_most / (0.8 * max_broadcast_rows()))
        if not 1 < num_passes <= MAX_PASSES:
            return self.pick(df)
        batch_id = F.pmod(F.xxhash64(*self.keys.columns), F.lit(num_passes))
        batches = (
            KeySet.measured(self.keys.filter(batch_id == i)) for i in range(num_passes)
        )
        return reduce(
            DataFrame.union, (materialize(batch.pick(df)) for batch in batches)
        )

    def leave_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no key, the complement of :meth:`pick`."""
        return self._join(df, "left_anti")

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add ``flag_col``, which is true for rows that :meth:`pick` selects and null otherwise."""
        flags_df = self.keys.distinct().withColumn(flag_col, F.lit(True))
        flags_df = F.broadcast(flags_df) if fits_broadcast(self.at_most) else flags_df
        return lookup_join_null_safe(df, flags_df, self.keys.columns, "left")

    def _having(self, df: DataFrame, condition: str) -> KeySet:
        key_cols = self.keys.columns
        existing_df = df.filter(self.in_span()).select(
            *key_cols, F.lit(1).alias("_held")
        )
        aggregated_df = (
            existing_df.union(self.keys.select(*key_cols, F.lit(0)))
            .groupBy(*key_cols)
            .agg(F.expr(f"min(_held) = 0 AND {condition} AS _is_found"))
        )
        return KeySet.measured(
            materialize(aggregated_df.filter("_is_found").select(*key_cols))
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys_df = (
            F.broadcast(self.keys)
            if fits_broadcast(self.at_most)
            else self.keys.distinct()
        )
        return lookup_join_null_safe(df, keys_df, keys_df.columns, how)


def filter_by_key_sets(df: DataFrame, *key_sets: KeySet) -> DataFrame:
    """Return the rows that match any of the key sets, in one scan and without duplicating rows."""
    flagged_df = df.filter(reduce(or_, (key_set.in_span() for key_set in key_sets)))
    flag_cols = [f"_in_set_{i}" for i in range(len(key_sets))]
    for key_set, flag_col in zip(key_sets, flag_cols):
        flagged_df = key_set.mark(flagged_df, flag_col)
    return flagged_df.filter(F.coalesce(*flag_cols, F.lit(False))).drop(*flag_cols)
