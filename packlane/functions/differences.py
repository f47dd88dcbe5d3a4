"""Change detection predicates that differ in their null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType


def differs_exactly(old: Column, new: Column, kind: DataType) -> Column:
    """Check for null-safe inequality, so a transition to or from null counts as a change."""
    return ~old.eqNullSafe(new)


def differs_where_known(old: Column, new: Column, kind: DataType) -> Column:
    """Check for inequality, returning false if either value is null."""
    return F.coalesce(old != new, F.lit(False))


def differs_beyond_blanks(old: Column, new: Column, kind: DataType) -> Column:
    """Check for inequality, treating null strings as empty and null numbers as 0."""
    if not isinstance(kind, StringType | NumericType):
        return differs_exactly(old, new, kind)
    fill_value = F.lit("" if isinstance(kind, StringType) else 0).cast(kind)
    return F.coalesce(old, fill_value) != F.coalesce(new, fill_value)
