"""Table-driven tests for column expressions. The misspelt and malformed strings are synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from itinera.functions import convert, labels, numeric, text
from itinera.scale.frames import literal_frame


@pytest.fixture
def check(strained):
    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        df = literal_frame(strained, enumerate(cases), f"place int, value {data_type}")
        results = dict(df.select("place", column_fn(col("value"))).collect())
        assert {value: results[index] for index, value in enumerate(cases)} == cases

    return assert_cases


def test_tidy_normalizes_all_unicode_whitespace(check):
    cases = {f"{space}a{space}{space}b{space}": "a b" for space in text.WHITE_SPACE}
    check(
        text.tidy,
        cases | {None: None, "": None, " \xa0\t": None, "a\u200bb": "a\u200bb"},
    )


def test_country_key(check):
    cases = {
        "saint-bélo  o'rane": "Saint-Bélo O'Rane",
        "ÎLE\xa0VERTE ": "Île Verte",
        "Usa": "USA",
        " usa\n": "USA",
        "usa east": "Usa East",
        "McLand": "Mcland",
        "zone 3b": "Zone 3B",
        "France\n": "France",
        "a🙂b": "A🙂B",
        "İzmir": "İzmir",
        " ": None,
        None: None,
    }
    check(text.country_key, cases)


def test_country_key_matches_python_title_case_and_is_idempotent(check):
    rng = random.Random(1)
    raw_values = {
        "".join(rng.choices("aAbBéÉøØжЖ -'_.$\\9\t\xa0", k=rng.randint(1, 7)))
        for _ in range(3000)
    }
    expected = {raw: " ".join(raw.split()).title() or None for raw in raw_values}
    check(text.country_key, expected)
    check(text.country_key, {key: key for key in expected.values()})


def test_destination_code_preserves_suffix_after_first_underscore(check):
    cases = {
        "cITY_12_old": "City_12_old",
        "old  town_a  B": "Old Town_a B",
        "_x": "_x",
        "lac d'or": "Lac D'Or",
    }
    check(
        text.destination_code,
        cases | {"City_1\n": "City_1", "city _1": "City _1", "\t": None, None: None},
    )


def test_audit_keys_use_lenient_normalization(check):
    check(
        text.audit_country,
        {" USA\xa0": "Usa", "new  land": "New  Land", "": "", None: "Nan"},
    )
    check(
        text.audit_destination,
        {" CITY_1 city_x ": "City_1 City_x", "town": "town", None: "nan"},
    )


def test_to_number(check):
    valid_cases = {
        "5.": 5.0,
        ".5": 0.5,
        "\xa0-1.5E+2 ": -150.0,
        "+7": 7.0,
        "1e-999": 0.0,
    }
    invalid_values = [
        "8,4",
        "7d",
        "1f",
        "inf",
        "NaN",
        "1e999",
        "0x10",
        "1_000",
        "٣",
        ".",
        "e5",
        "1e",
        "1 2",
        "",
        None,
    ]
    check(convert.to_number, valid_cases | dict.fromkeys(invalid_values))


def test_to_amount_drops_commas(check):
    check(
        convert.to_amount,
        {"48,000": 48000.0, " 1,2,3.5": 123.5, ",": None, "12 EUR": None},
    )


def test_to_day(check):
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        " 2021-03-17T23:59:59": date(2021, 3, 17),
        "1500-01-01": date(1500, 1, 1),
    }
    invalid_values = [
        "2023-02-29",
        "0000-01-01",
        "2021-3-1",
        "2021",
        "2021-03-01 24:00:00",
        "2021-03-01 x",
        None,
    ]
    check(convert.to_day, valid_cases | dict.fromkeys(invalid_values))


def test_utc_day_ignores_session_time_zone(check):
    timestamps = [
        datetime(2026, 1, 5, 23, 59, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 12, tzinfo=timezone.utc),
    ]
    check(
        convert.utc_day,
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )


def test_finite(check):
    check(
        convert.finite,
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
        "double",
    )


def test_clip_preserves_nulls(check):
    check(
        lambda value: numeric.clip(value, 0, 1),
        {-2.0: 0.0, 0.3: 0.3, 9.0: 1.0, None: None},
        "double",
    )


def test_to_hundreds_rounds_half_to_even(check):
    check(
        numeric.to_hundreds,
        {12250.0: 12200.0, 12350.0: 12400.0, 12250.1: 12300.0, None: None},
        "double",
    )


def test_min_max_scale_with_zero_range_returns_midpoint_even_for_nulls(check):
    check(
        lambda value: numeric.min_max_scale(value, 2.0, 6.0),
        {3.0: 0.25, None: None},
        "double",
    )
    check(
        lambda value: numeric.min_max_scale(value, 3.0, 3.0),
        {3.0: 0.5, None: 0.5},
        "double",
    )
    check(lambda value: numeric.min_max_scale(value, None, None), {None: 0.5}, "double")


def test_format_fixed_rounds_decimal_ties_to_even(check):
    tie_cases = {0.125: "0.12", 0.475: "0.48", 2.675: "2.68"}
    cases = tie_cases | {
        0.1251: "0.13",
        -0.001: "-0.00",
        1e15: f"{1e15:.2f}",
        None: None,
    }
    check(lambda value: labels.format_fixed(value, 2), cases, "double")


def test_format_percent(check):
    check(
        lambda ratio: labels.format_percent(ratio, 1),
        {0.0125: "1.2%", 0.0135: "1.4%", 1.0: "100.0%", None: None},
        "double",
    )


def test_compact(check):
    cases = {
        1.225e9: "1.22 B",
        4.5e6: "4.50 M",
        12350.0: "12.4 K",
        -12250.0: "-12.2 K",
        986.5: "986",
        999.6: "1,000",
    }
    check(labels.compact, cases | {999_999.0: "1000.0 K", None: "n/a"}, "double")
    check(
        lambda value: labels.compact(value, " EUR"),
        {350_000.0: "350.0 K EUR", None: "n/a"},
        "double",
    )
