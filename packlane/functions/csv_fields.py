r"""Column expressions for parsing the CSV dialect of the staged files.

Fields are comma-separated and may be enclosed in double quotes. In a quoted field, quotes are
escaped by doubling, and commas and line breaks are literal. An unquoted field that is empty or
``\N`` is null.

``from_csv`` is too permissive for a load that must reject malformed files: it repairs broken
quoting, parses ``"1,5"`` as the number 15 and can't distinguish a quoted ``"\N"`` from null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlane.functions.times import parse_day, parse_timestamp

NULL_MARKERS = ("", r"\N")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|[^",\n]*+)'
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, keeping quotes. Return null if its quoting is malformed."""
    is_plain = ~record.contains('"') & ~record.contains("\n")
    is_well_formed = record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(is_plain, F.split(record, ",")).when(is_well_formed, fields)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside an unclosed quoted field."""
    return line.contains('"') & line.rlike(
        rf"\A(?:{_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z"
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a raw field. Unquoted null markers become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(
        ~field.isin(*NULL_MARKERS), field
    )


def try_cast_strict(text: Column, data_type: str) -> Column:
    """Strictly cast ``text`` to the Spark SQL type ``data_type``, returning null if invalid."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_day(text)
    if data_type == "timestamp_ntz":
        return parse_timestamp(text)
    has_decimals = data_type.startswith("decimal") and not data_type.endswith(",0)")
    pattern = _DECIMAL_PATTERN if has_decimals else _INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(data_type))
