"""Tests for value parsing, key generation and date arithmetic. Malformed inputs are synthetic."""

import datetime

import numpy as np
import pytest

from tallystar.functions.dates import (
    date_literal,
    iso_date,
    workday,
    workdays_before,
    working_days,
)
from tallystar.functions.keys import fingerprint, surrogate_key
from tallystar.functions.text import normal_name
from tallystar.functions.values import read_date, read_flag, read_number, read_text
from tallystar.operators.combine import create_literal_df
from tallystar.operators.dimensions import build_calendar, build_date_spine
from tallystar.rules import NULL_TOKENS, Rules
from tests.comparison import collect_rows
from tests.samples import day


def assert_column_mapping(spark, column, expected):
    input_df = create_literal_df(spark, [(text,) for text in expected], "text STRING")
    assert dict(input_df.select("text", column).collect()) == expected


def test_read_text_nullifies_only_exact_null_tokens(spark):
    assert len(set(NULL_TOKENS)) == 19
    unchanged = {text: text for text in ("na", " NA", "none", "NULL ", " ", "0")}
    assert_column_mapping(
        spark, read_text("text"), {**dict.fromkeys([None, *NULL_TOKENS]), **unchanged}
    )


def test_read_date_accepts_only_valid_complete_dates(spark):
    leap_day = dict.fromkeys(
        ["2024-02-29", "2024-02-29 23:59:59", "2/29/2024", "02/29/2024"],
        day("2024-02-29"),
    )
    invalid = [
        "2023-02-29",
        "2025",
        "2025-04",
        "2024-2-9",
        "2024-02-29 junk",
        "2024-02-29 24:00:00",
        "29/2/2024",
        "2/29/24",
        "0000-01-01",
        "1/1/0000",
        "2024-02-29\n",
        " 2024-02-29",
        "2024-02-29T10:00:00",
    ]
    expected = {
        **leap_day,
        "0001-01-01": datetime.date.min,
        **dict.fromkeys([*invalid, *NULL_TOKENS]),
    }
    assert_column_mapping(spark, read_date("text"), expected)


def test_read_number_accepts_only_finite_decimals(spark):
    valid = {
        "2": 2.0,
        " 2.25 ": 2.25,
        "+1": 1.0,
        "-.5": -0.5,
        "3.": 3.0,
        "2.5E-1": 0.25,
        "1e308": 1e308,
    }
    invalid = [
        "1,5",
        "1d",
        "2f",
        "0x1p3",
        "Infinity",
        "-1e999",
        "1e",
        ".",
        "\t1",
        "1\n",
        "٣",
    ]
    assert_column_mapping(
        spark, read_number("text"), {**valid, **dict.fromkeys([*invalid, *NULL_TOKENS])}
    )


def test_read_flag_requires_exact_match(spark):
    invalid = dict.fromkeys(["yes", "Yes ", "TRUE", "Y", "1", *NULL_TOKENS])
    assert_column_mapping(
        spark, read_flag("text"), {"Yes": True, "No": False, **invalid}
    )


def test_null_tokens_and_date_formats_are_configurable(spark):
    rules = Rules(
        null_tokens=("-999", "it's\\gone"), extra_date_formats=("dd.MM.yyyy",)
    )
    assert_column_mapping(
        spark, read_text("text", rules), {"NA": "NA", "-999": None, "it's\\gone": None}
    )
    assert_column_mapping(
        spark, read_number("text", rules), {"-999": None, "-998": -998.0}
    )
    assert_column_mapping(
        spark,
        read_date("text", rules),
        {"14.05.2024": day("2024-05-14"), "31.02.2024": None},
    )
    assert_column_mapping(
        spark, read_text("text", Rules(null_tokens=())), {"": "", None: None}
    )


def test_surrogate_key_is_sha256_prefix_of_raw_text(spark):
    expected = {
        "abc": "ba7816bf8f01cfe",
        "Acme": "37036cd8f9746d3",
        "acme": "822b33ad87c148a",
        "Acme ": "dd526ac42a56d49",
        "Zoë": "c6a12698582fc11",
        "": "e3b0c44298fc1c1",
        None: None,
    }
    assert_column_mapping(spark, surrogate_key("text"), expected)
    assert_column_mapping(
        spark,
        surrogate_key("text", Rules(key_width=20)),
        {"abc": "ba7816bf8f01cfea4141"},
    )
    with pytest.raises(ValueError, match="key_width"):
        Rules(key_width=65)


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("ab", None),
        (None, "ab"),
        ("", ""),
        (None, None),
        ("-", "-"),
        ("0:", None),
    ]
    assert (
        create_literal_df(spark, pairs, "a STRING, b STRING")
        .select(fingerprint("a", "b"))
        .distinct()
        .count()
        == 8
    )


def test_normal_name_normalizes_only_case_spaces_and_unicode_form(spark):
    assert_column_mapping(
        spark,
        normal_name("text"),
        {"  ZOË   Li ": "zoë li", "a\tb": "a\tb", None: None},
    )


def test_calendar_matches_python_datetime(spark):
    dates = [day("2020-01-01") + datetime.timedelta(offset) for offset in range(4018)]
    expected = [
        (
            date,
            f"{date:%A}",
            date.isoweekday(),
            date.day,
            date.timetuple().tm_yday,
            date.isocalendar().week,
            date.month,
            f"{date:%B}",
            (date.month + 2) // 3,
            date.year,
            date.weekday() >= 5,
        )
        for date in dates
    ]
    assert dates[-1] == day("2030-12-31")
    assert collect_rows(build_calendar(spark)) == expected


def test_date_spine_is_empty_for_reversed_range(spark):
    assert build_date_spine(spark, day("2024-01-05"), day("2024-01-01")).isEmpty()


@pytest.mark.parametrize("first", ["0001-01-01", "1969-12-20", "2024-02-20"])
def test_working_day_arithmetic_matches_numpy(spark, first):
    last = day(first) + datetime.timedelta(20)
    middle = day(first) + datetime.timedelta(10)
    result_df = build_date_spine(spark, day(first), last).select(
        "date",
        iso_date("date"),
        working_days("date", date_literal(middle)),
        workday(workdays_before("date")),
    )
    for date, iso_string, count, next_workday in result_df.collect():
        assert iso_string == date.isoformat()
        assert count == max(0, np.busday_count(date, middle + datetime.timedelta(1)))
        assert next_workday == np.busday_offset(date, 0, roll="forward").item()
