"""Ratios of counts with exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to two decimals. Return null if ``denominator`` is 0.

    Both inputs are integers, and rounding uses integer arithmetic: in floating point, 201 / 200 is
    just below 1.005 and could be rounded down.
    """
    numerator = numerator.cast("long")
    denominator = F.nullif(denominator.cast("long"), F.lit(0))
    rounding_offset = F.when(numerator < 0, -F.abs(denominator)).otherwise(
        F.abs(denominator)
    )
    return (
        F.call_function("div", numerator * 200 + rounding_offset, denominator * 2)
        / 100.0
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded as in :func:`ratio`."""
    return ratio(numerator * 100, denominator)
