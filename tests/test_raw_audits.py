"""Raw source audits on ten synthetic rows, checked against hand-computed results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col

from itinera.plans import processing, quality
from tests import samples
from tests.comparing import assert_rows

UNNORMALIZED_NAME = "saint-bélo  o'rane"


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory) -> str:
    return samples.write_sources(
        tmp_path_factory.mktemp("raw"),
        destination_names=[("Ost", "City_1", "Alba")],
        destinations=[
            (1, " ost", "cITY_1", "8", "100", "4", "1e3"),
            (2, " ost", "cITY_1", "8", "100", "4", "1e3"),
            (3, "usa", "lac d'or", "7d", " ", None, "5."),
        ],
        market_signals=[
            (1, " ost", "2021-02-30", "1"),
            (2, None, "2021-03-01T00:00:00", "inf"),
        ],
        reviews=[
            ("OST", "City_1", "positive", math.nan),
            ("OST", "City_1", "positive", None),
        ],
        external_factors=[(UNNORMALIZED_NAME, None, "low", "")],
        campaigns=[
            ("nan", "City_1", "1,2,3", None, 5, "FAIL"),
            ("", "City_1", "12 EUR", 0.5, None, None),
        ],
    )


def test_country_spellings(spark, source_dir):
    assert_rows(
        processing.country_spellings(spark, source_dir),
        (" ost", "Ost", 3),
        ("OST", "Ost", 2),
        ("usa", "USA", 1),
        (UNNORMALIZED_NAME, "Saint-Bélo O'Rane", 1),
        ("nan", "Nan", 1),
        ("", None, 1),
    )


def test_top_labels_count_null_as_nan_and_break_ties_by_code_point(spark, source_dir):
    expected = [
        (" ost", 3, 1),
        ("OST", 2, 2),
        ("nan", 2, 3),
        ("", 1, 4),
        (UNNORMALIZED_NAME, 1, 5),
        ("usa", 1, 6),
    ]
    assert_rows(quality.top_country_labels(spark, source_dir), *expected)


def test_destination_lineage(spark, source_dir):
    assert_rows(
        processing.destination_lineage(spark, source_dir),
        ("Ost", "City_1", "Alba", True, 4),
        ("USA", "Lac D'Or", "Lac D'Or", False, 1),
        ("Saint-Bélo O'Rane", None, None, False, 1),
        ("Nan", "City_1", "City_1", False, 1),
        (None, "City_1", "City_1", False, 1),
    )


def test_coercion_counts_blank_parsed_and_rejected_values(spark, source_dir):
    assert_rows(
        processing.coercion_rejects(spark, source_dir),
        ("destinations", "attractiveness", 0, 2, 1),
        ("destinations", "cost", 1, 2, 0),
        ("destinations", "rating", 1, 2, 0),
        ("destinations", "visitors", 0, 3, 0),
        ("market", "month", 0, 1, 1),
        ("market", "demand_index", 0, 1, 1),
        ("campaigns", "campaign_budget", 0, 1, 1),
    )


def test_source_audit_treats_nan_and_null_as_the_same_missing_value(spark, source_dir):
    assert_rows(
        quality.raw_source_audit(spark, source_dir),
        ("destinations", 3, 6, 1, 1),
        ("market", 2, 3, 0, 1),
        ("reviews", 2, 4, 1, 2),
        ("external", 1, 4, 0, 1),
        ("campaigns", 2, 6, 0, 3),
    )


def test_raw_profile_does_not_count_blank_strings_as_missing(spark, source_dir):
    profile_df = quality.raw_quality_profile(spark, source_dir)
    assert profile_df.count() == 23
    assert_rows(
        profile_df.filter(col("column_name").isin("score", "cost", "roi")),
        ("reviews", "score", "double", 2, 2, 1, 0),
        ("destinations", "cost", "string", 3, 0, 0, 2),
        ("campaigns", "roi", "bigint", 2, 1, 0.5, 1),
    )


def test_string_column_examples_are_sorted_lexicographically(spark, source_dir):
    audit = {
        tuple(row[:2]): tuple(row[2:])
        for row in quality.categorical_audit(spark, source_dir).collect()
    }
    assert len(audit) == 20
    assert audit["campaigns", "country"] == (2, ["", "nan"])
    assert audit["destinations", "visitors"] == (2, ["1e3", "5."])
    assert audit["external", "destination"] == (0, [])
