"""Tests for the date, numeric and string helpers."""

import math
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from neolake.conventions import Days
from neolake.frames import fits_broadcast
from neolake.functions import (
    finite,
    is_earth,
    is_number_text,
    month_of,
    parse_number,
    positive,
    valid_day,
)
from neolake.ledger.reports import failure_cause
from tests.builders import make_df

INVALID_DAYS = [
    "2023-02-29",
    "2024-1-1",
    "2024-01-01 ",
    "2024-01-01\n",
    "2024-01-01T00",
    "0000-01-01",
    "2024",
    "",
    None,
]
INVALID_NUMBERS = [
    "",
    "1d",
    "1_000",
    "0x10",
    "Infinity",
    "-nan",
    "1\n",
    "\t1",
    "1e",
    "1,5",
    None,
]

CASES = {
    valid_day: {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys(INVALID_DAYS),
    },
    month_of: {"2024-02-29": "2024-02", **dict.fromkeys(INVALID_DAYS, "invalid")},
    is_number_text: {
        **dict.fromkeys([" 12.5 ", "+1E3", ".5", "3.", "NaN"], True),
        **dict.fromkeys(INVALID_NUMBERS, False),
    },
    parse_number: {" 12.5 ": 12.5, "-1e3": -1000.0, " nAn": None},
    is_earth: {" EARTH ": True, "Earth\t": False, "Mars": False, None: None},
    failure_cause: {
        " Timeout  after 30 s\nTraceback": "timeout after # s",
        None: "",
        "é" * 300: "é" * 200,
    },
    finite: {-2.0: -2.0, 0.0: 0.0, math.nan: None, math.inf: None, -math.inf: None},
    positive: {2.0: 2.0, 0.0: None, -2.0: None, math.nan: None, math.inf: None},
}


@pytest.mark.parametrize("function", CASES)
def test_column_function(spark, function):
    data_type = "double" if function in (finite, positive) else "string"
    df = make_df(
        spark, {"value": data_type}, [{"value": value} for value in CASES[function]]
    )
    assert df.select(function("value")).toArrow().column(0).to_pylist() == list(
        CASES[function].values()
    )


def test_date_range_lists_spanned_months():
    assert Days(date(2023, 11, 30), date(2024, 1, 1)).months == {
        "2023-11",
        "2023-12",
        "2024-01",
    }


@given(st.sets(st.dates()))
def test_covering_range_includes_only_months_of_input_dates(days):
    date_range = Days.covering([day.isoformat() for day in days])
    assert date_range.months == {day.isoformat()[:7] for day in days}
    assert date_range.count == ((max(days) - min(days)).days + 1 if days else 0)


@pytest.mark.parametrize(
    ("limit", "fits"), [("10MB", True), ("1m", False), ("2000000", True), ("-1", False)]
)
def test_broadcast_threshold_supports_size_units(spark, configure, limit, fits):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    assert fits_broadcast(spark, 2_000_000) is fits
