"""Test lenient casting of string cells to SQL types."""

import calendar
import itertools
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df
from tillstar.functions.cells import as_cell, as_type

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
NON_NUMERIC_CELLS = [
    None,
    "",
    " ",
    "abc",
    "$5",
    "1,200",
    "1 2",
    "inf",
    "nan",
    "0x10",
    "1e",
    "٣",
    "5\xa0",
]

EXAMPLES = {
    "int": {
        "007": 7,
        "+5": 5,
        "\t-5\x00": -5,
        "12.7": 12,
        "-0.5": 0,
        "1e3": 1000,
        "4d": 4,
        "2147483647": INT_MAX,
        "2147483648": 0,
        "99999999999.0": INT_MAX,
        "-1e400": -INT_MAX - 1,
        "Infinity": INT_MAX,
        "NaN": 0,
        **dict.fromkeys(NON_NUMERIC_CELLS, 0),
    },
    "bigint": {
        "99999999999": 99999999999,
        "9223372036854775807": LONG_MAX,
        "9223372036854775808": 0,
        "9007199254740993.0": 9007199254740993,
        " -9007199254740993d\t": -9007199254740993,
        "9.007199254740993e15": 9007199254740993,
        "0.99999999999999999": 0,
        "-.999999999999999999999999": 0,
        "9223372036854775808.5": LONG_MAX,
        "1e-999999999": 0,
        "1e19": LONG_MAX,
        "-Infinity": -LONG_MAX - 1,
        **dict.fromkeys(NON_NUMERIC_CELLS, 0),
    },
    "double": {
        " 1.005 ": 1.005,
        "1.": 1,
        "2.5F": 2.5,
        "-Infinity": -math.inf,
        **dict.fromkeys(NON_NUMERIC_CELLS, 0),
    },
    "decimal(5,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "-0.004": 0,
        ".5": Decimal("0.5"),
        "999.994": Decimal("999.99"),
        **dict.fromkeys(["999.995", "1e300", "NaN", "-NaN", "Infinity"]),
        **dict.fromkeys(NON_NUMERIC_CELLS, 0),
    },
    "date": {
        " 01/02/2021\n": date(2021, 1, 2),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            [None, "", "2025-01-02", "1/2/25", "1/2/02025", "1/2/2025 10:00", "1/2"]
        ),
    },
    "string": {None: "", "": "", " a ": " a "},
}


def cast_cells(spark, cells, sql_type):
    df = make_df(spark, [(cell,) for cell in cells], cell="string")
    return dict(df.selectExpr("cell", as_type("cell", sql_type)).collect())


@pytest.mark.parametrize("sql_type", EXAMPLES)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_match_examples_regardless_of_ansi_mode(spark, sql_type, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert cast_cells(session, EXAMPLES[sql_type], sql_type) == EXAMPLES[sql_type]


def test_day_past_month_end_is_clamped_to_last_day(spark):
    expected = {}
    for year, month, day in itertools.product(
        [0, 1, 1900, 2024, 9999], range(14), range(33)
    ):
        is_parseable = year >= 1 and 1 <= month <= 12 and 1 <= day <= 31
        expected[f"{month}/{day}/{year:04d}"] = (
            date(year, month, min(day, calendar.monthrange(year, month)[1]))
            if is_parseable
            else None
        )
    assert cast_cells(spark, expected, "date") == expected


def test_amounts_round_half_up_without_float_error(spark):
    amounts = [
        Decimal(base) + Decimal(n) / 1000
        for base in (0, 10**9)
        for n in range(-999, 999)
    ]
    expected = {
        str(amount): amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    }
    assert cast_cells(spark, expected, "decimal(12,2)") == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    cells=st.lists(
        st.text("0129+-./eEdf \t\x7f", max_size=12), min_size=50, unique=True
    )
)
def test_casts_never_raise_or_return_null_numbers(spark, cells):
    for sql_type in ("int", "bigint", "double"):
        assert None not in cast_cells(spark, cells, sql_type).values()
    assert len(cast_cells(spark, cells, "date")) == len(cells)


@pytest.mark.parametrize(
    "sql_type, values",
    [
        ("date", [date(1, 1, 1), date(2024, 2, 29), date(9999, 12, 31), None]),
        ("decimal(12,2)", [Decimal("0"), Decimal("-12.50"), Decimal("9999999999.99")]),
        ("bigint", [-LONG_MAX - 1, LONG_MAX]),
    ],
)
def test_values_round_trip_through_string_cells(spark, sql_type, values):
    df = make_df(spark, [(value,) for value in values], value=sql_type)
    round_trip_df = df.selectExpr(as_type(as_cell("value", sql_type), sql_type))
    assert [value for (value,) in round_trip_df.collect()] == values
