from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from packlane.functions import csv_fields, differences, ratios, times
from tests.building import make_df


def evaluate(spark, schema, rows, expression):
    return (
        make_df(spark, schema, rows).select(expression).toArrow().column(0).to_pylist()
    )


def assert_cases(spark, function, cases):
    results = evaluate(
        spark, "text string", [(text,) for text in cases], function(F.col("text"))
    )
    assert dict(zip(cases, results, strict=True)) == cases


def test_parse_day_requires_valid_date_in_exact_format(spark):
    invalid = ["29-02-2023", "1-3-2021", "2024-01-05", " 01-01-2024", "01-01-2024\n"]
    valid = {"29-02-2024": date(2024, 2, 29), "10-10-1582": date(1582, 10, 10)}
    assert_cases(
        spark,
        times.parse_day,
        valid | dict.fromkeys([*invalid, "01-01-0000", "", None]),
    )


def test_parse_shift_accepts_only_supported_formats(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    valid = {
        "10-03-2024 02:30": dst_gap_time,
        "2024-03-10 02:30": dst_gap_time,
        "2024-03-10 02:30:59": dst_gap_time.replace(second=59),
        "10-03-2024": datetime(2024, 3, 10),
    }
    invalid = [
        "2024-03-10",
        "10-03-2024 02:30:00",
        "10-03-2024 24:00",
        "31-04-2024",
        "06:00",
    ]
    assert_cases(spark, times.parse_shift, valid | dict.fromkeys(invalid))


def test_time_arithmetic_ignores_session_time_zone(spark):
    intervals = [
        (datetime(2024, 1, 1, 8, 59), datetime(2024, 1, 1, 9, 1)),
        (datetime(2024, 1, 1, 22, 0), datetime(2024, 1, 1, 6, 0)),
        (datetime(2024, 3, 9, 2, 30), datetime(2024, 3, 10, 2, 30, 0, 250_000)),
    ]
    schema = "start timestamp_ntz, end timestamp_ntz"
    start = F.col("start")
    end = F.col("end")
    assert evaluate(
        spark, schema, intervals, times.hour_boundaries_between(start, end)
    ) == [1, -16, 24]
    seconds = evaluate(spark, schema, intervals, times.seconds_between(start, end))
    assert seconds == [120, -57_600, Decimal("86400.25")]
    assert evaluate(spark, schema, intervals, times.truncate_to_hour(end))[
        2
    ] == datetime(2024, 3, 10, 2)


def test_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (num, denom) for num in range(-210, 211) for denom in (-200, -8, 3, 40, 200)
    ]
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
    ]
    ratio = ratios.ratio(F.col("a"), F.col("b"))
    assert evaluate(spark, "a int, b int", pairs, ratio) == [
        float(value) for value in expected
    ]
    assert evaluate(spark, "a int, b int", [(1, 0), (1, None)], ratio) == [None, None]


@pytest.mark.parametrize(
    ("differs", "expected"),
    [
        (differences.differs_exactly, [False, True, True, True, False]),
        (differences.differs_where_known, [False, True, False, False, False]),
        (differences.differs_beyond_blanks, [False, True, True, False, False]),
    ],
)
def test_difference_predicates_handle_nulls_and_empty_strings(spark, differs, expected):
    pairs = [("a", "a"), ("a", "A"), (None, "a"), ("", None), (None, None)]
    is_different = differs(F.col("old"), F.col("new"), StringType())
    assert evaluate(spark, "old string, new string", pairs, is_different) == expected


def test_csv_records_are_parsed_into_fields(spark):
    long_field = 'a "quote", ' * 20_000
    well_formed = {
        r"a,,\N, b ,NULL": ["a", None, None, " b ", "NULL"],
        r'"","\N",': ["", r"\N", None],
        '"a,b","say ""hi""","two\nlines"': ["a,b", 'say "hi"', "two\nlines"],
        '"' + long_field.replace('"', '""') + '"': [long_field],
    }
    # Synthetic records, deliberately corrupted for this test.
    malformed = ['"cut off', 'in"side', '"a"b', ' "a"', "bare\nbreak", '"a""']

    def parse_fields(record):
        return F.transform(csv_fields.split_fields(record), csv_fields.field_text)

    assert_cases(spark, parse_fields, well_formed | dict.fromkeys(malformed))


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", " 1", "1e3", "", "٣"],
        ),
        ("decimal(38,0)", {"9" * 38: Decimal("9" * 38)}, ["9" * 39, "1.0", "555-01"]),
        (
            "decimal(10,2)",
            {"-1.005": Decimal("-1.01"), "3": Decimal(3)},
            ["99999999.995", "1,5"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            ["2024-03-10 02:30", "2024-03-10T02:30:00", "2024-02-30 00:00:00"],
        ),
    ],
)
def test_strict_cast_returns_null_for_invalid_values(spark, kind, readable, unreadable):
    cases = readable | dict.fromkeys(unreadable)
    assert_cases(spark, lambda text: csv_fields.try_cast_strict(text, kind), cases)
