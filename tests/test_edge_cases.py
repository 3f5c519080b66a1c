"""Exact results on small invented bars that hit the mart's corner cases."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tickmart.operators import marts
from tickmart.schema import BAR_SCHEMA, FEED_LINES_SCHEMA

# Invented bars (UTC): an exact duplicate, two days, ties on volume and
# close, a midnight bar, a label wrapping at midnight, a rounding half,
# a volume sum beyond 32 bits and an all-zero bar at the epoch.
FIRST_FILE = """timestamp,open,high,low,close,volume,symbol
2024-03-04 10:30:00,104.0000,109.0000,95.0000,104.0000,1000,AAA
2024-03-04 10:00:00,100.0000,101.5000,99.0000,101.0000,1000,AAA
2024-03-04 10:15:00,101.0000,104.5000,100.5000,104.0000,900,AAA
2024-03-04 10:00:00,100.0000,101.5000,99.0000,101.0000,1000,AAA
2024-03-05 00:00:00,103.0000,103.0000,97.0000,98.0000,50,AAA
2024-03-04 23:45:00,200.0000,200.0000,199.9900,199.9900,2000000000,BBB
2024-03-04 23:30:00,200.0000,200.0100,200.0000,200.0100,2000000000,BBB
1970-01-01 00:00:00,0.0000,0.0000,0.0000,0.0000,0,ZZZ"""

# A later invented file: a revised bar, a quoted comma, a short line, an
# extra field and a volume that is not a number.
SECOND_FILE = """timestamp,open,high,low,close,volume,symbol
2024-03-04 10:15:00,101.0000,104.5000,100.5000,104.2500,950,AAA
2024-03-04 11:00:00,5.0000,5.0000,5.0000,5.0000,7,"C,D"
service unavailable,EEE
2024-03-04 11:00:00,5.0000,5.0000,5.0000,5.0000,7,FFF,extra
2024-03-04 11:00:00,5.0000,5.0000,5.0000,5.0000,many,GGG"""

SYMBOL_MART = [
    ("AAA", 2950, "100.0000", "98.0000", "-2.00", "2024-03-05", "2024-03-04 09:45:00 - 10:15:00",
     "2024-03-04 10:00:00 - 10:30:00", "2024-03-04 23:45:00 - 00:15:00"),
    ("BBB", 4000000000, "200.0000", "199.9900", "0.00", "2024-03-04", "2024-03-04 23:15:00 - 23:45:00",
     "2024-03-04 23:15:00 - 23:45:00", "2024-03-04 23:30:00 - 00:00:00"),
    ("ZZZ", 0, "0.0000", "0.0000", None, "1970-01-01", "1969-12-31 23:45:00 - 00:15:00",
     "1969-12-31 23:45:00 - 00:15:00", "1969-12-31 23:45:00 - 00:15:00"),
]

DAILY_AAA = [
    ("AAA", 2900, "100.0000", "104.0000", "4.00", "2024-03-04", "2024-03-04 09:45:00 - 10:15:00",
     "2024-03-04 10:00:00 - 10:30:00", "2024-03-04 09:45:00 - 10:15:00"),
    ("AAA", 50, "103.0000", "98.0000", "-4.85", "2024-03-05", "2024-03-04 23:45:00 - 00:15:00",
     "2024-03-04 23:45:00 - 00:15:00", "2024-03-04 23:45:00 - 00:15:00"),
]


def _lines(spark, files):
    rows = [(name, i, line) for name, text in files for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def _first_file(spark):
    return _lines(spark, [("1709596800_AAA.csv", FIRST_FILE)])


def _both_files(spark):
    return _lines(spark, [("1709596800_AAA.csv", FIRST_FILE), ("1709683200_AAA.csv", SECOND_FILE)])


def _text(rows):
    return sorted(tuple(None if v is None else str(v) if not isinstance(v, int) else v for v in r) for r in rows)


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], BAR_SCHEMA)
    assert marts.symbol_mart(empty).count() == 0
    assert marts.daily_mart(empty).count() == 0


def test_null_measures_are_skipped_for_extremes(spark):
    rows = [
        (dt.datetime(2024, 3, 4, 10, 0, tzinfo=dt.timezone.utc), None, None, None, None, None, "NUL"),
        (dt.datetime(2024, 3, 4, 10, 15, tzinfo=dt.timezone.utc), D("2"), D("2"), D("2"), D("3"), 10, "NUL"),
    ]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    (row,) = marts.symbol_mart(bars).collect()
    assert row.opening_rate is None and row.percent_diff is None
    assert row.max_volume_time_interval == "2024-03-04 10:00:00 - 10:30:00"
    assert row.total_volume == 10
