"""Tests for column expressions against expected values and Python reference implementations."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marginpost.functions import display, numbers, text
from marginpost.functions.dates import month_number, month_of_number, utc_day
from marginpost.functions.headers import is_margin_header, is_money_header
from marginpost.schema import (
    MARGIN_COLUMNS,
    MONEY_COLUMNS,
    SHEET_COLUMNS,
    holds_margin,
    holds_money,
)

NUMBER_LIKE = st.one_of(
    st.text("0123456789.eE+- \t\nd,%", max_size=8),
    st.floats().map(repr),
    st.integers(-4000, 4000).map(lambda n: str(n / 2000)),
)


def apply_column_function(spark, function, inputs, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            numbers.money,
            "string",
            {"0.5": 0, "1.5": 2, "2.5": 2, "-2.5": -2, "1e3": 1000},
        ),
        (
            numbers.money,
            "string",
            dict.fromkeys(["$5", "12%", "12d", "NaN", "1e15", "", None], 0),
        ),
        (
            numbers.money,
            "double",
            {12345678.5: 12345678, float("inf"): 0, float("nan"): 0},
        ),
        (numbers.margin, "string", {"0.5015": 0.501, "0.0625": 0.062, "12%": 0.0}),
        (
            numbers.plausible_margin,
            "string",
            {"-1": -1.0, "1.0001": None, "1\x85": None},
        ),
        (
            display.money_text,
            "long",
            {1234567: "1,234,567", -1234: "-1,234", None: None},
        ),
        (display.money_text, "double", {1999.9: "2,000", 2.5: "2"}),
        (
            display.parse_money_text,
            "string",
            {"-9,007,199,254,740,993": -(2**53) - 1, "": None},
        ),
        (display.date_text, "date", {date(2025, 3, 9): "03/09/2025"}),
        (display.period_label, "date", {date(2024, 9, 30): "Sep, 2024"}),
        (
            text.item_id,
            "string",
            {"00123": "123", " 123.0": "123", "12.9": "12", "000": "0"},
        ),
        (
            text.item_id,
            "string",
            {"SP-7.0 ": "SP-7.0", "9" * 20: "9" * 20, "07\n": "07\n"},
        ),
        (
            text.first_name,
            "string",
            {"Doe, Jane Q": "Jane", "Doe,Jane": "Jane", "Doe,": ""},
        ),
        (
            text.first_name,
            "string",
            {"Doe, Jr., Jane": "Jr.", "\xa0Jane Doe ": "Jane Doe"},
        ),
        (text.first_name, "string", {"Doe,\xa0 Jane\xa0Q": "Jane", "Doe, , Jane": ""}),
        (text.safe_file_name, "string", {'a/\\:*?"<>|é': "a_________é"}),
        (text.escape_markup, "string", {"<a> &lt; 'b'": "&lt;a&gt; &amp;lt; 'b'"}),
        (text.single_line, "string", {"a\r\nb\x00": "a  b "}),
    ],
)
def test_column_functions_return_expected_values(spark, function, kind, cases):
    assert apply_column_function(spark, function, list(cases), kind) == list(
        cases.values()
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMBER_LIKE, min_size=40, max_size=80))
def test_numeric_coercion_matches_numpy(spark, cells):
    def parse_number(cell: str) -> float:
        is_numeric = re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", cell)
        return float(cell) if is_numeric and abs(float(cell)) < 1e15 else 0.0

    actual = apply_column_function(
        spark, lambda cell: F.struct(numbers.money(cell), numbers.margin(cell)), cells
    )
    assert list(map(tuple, actual)) == [
        (np.round(x), np.round(x, 3)) for x in map(parse_number, cells)
    ]


def test_percent_text_matches_python_formatting(spark):
    fractions = [
        -0.0,
        99_999.999,
        100_000.0,
        -1e12,
        *(k / 1000 for k in range(-30_000, 30_000)),
    ]
    formatted = apply_column_function(spark, display.percent_text, fractions, "double")
    assert formatted == [f"{100 * fraction:.1f}%" for fraction in fractions]


def test_header_classification_matches_in_spark_and_python(spark):
    expected = {
        "Net Sales": (True, False),
        "Sales Margin": (False, True),
        "Repeat Sales": (False, False),
        "Shopper": (True, False),
        "OPP MARGIN": (True, True),
    }
    spark_flags = apply_column_function(
        spark,
        lambda h: F.struct(is_money_header(h), is_margin_header(h)),
        list(expected),
    )
    assert list(map(tuple, spark_flags)) == list(expected.values())
    assert [(holds_money(name), holds_margin(name)) for name in expected] == list(
        expected.values()
    )
    assert tuple(filter(holds_money, SHEET_COLUMNS)) == MONEY_COLUMNS
    assert tuple(filter(holds_margin, SHEET_COLUMNS)) == MARGIN_COLUMNS


def test_folder_names_are_path_safe_and_unique_for_similar_inputs(spark):
    inputs = ["pat@example.com", "Pat@example.com", "", "..", "../../etc", "_x"]
    inputs += ["é" * 400, "a" * 400]
    names = apply_column_function(spark, text.folder_name, inputs)
    assert len(set(names)) == len(inputs)
    assert all(re.fullmatch(r"[a-z0-9-][a-z0-9@.-]{16,80}", name) for name in names)


def test_dates_use_utc_regardless_of_session_time_zone(strained_spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2024)
    ]
    days = apply_column_function(strained_spark, utc_day, timestamps, "timestamp")
    assert days == [timestamp.date() for timestamp in timestamps]
    months = apply_column_function(
        strained_spark, lambda day: month_of_number(month_number(day) + 1), days, "date"
    )
    assert months == [date(1970, 1, 1), date(2025, 1, 1)]
