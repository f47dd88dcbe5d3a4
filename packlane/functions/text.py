"""Normalization for comparing user-entered text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters. Non-ASCII letters are unchanged."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)
