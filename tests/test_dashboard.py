"""Tests for the dashboard, using a stored six-row synthetic gold table and hand-computed expected results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, when

from itinera.operators.downloads import read_export
from itinera.operators.gold import GOLD_COLUMNS
from itinera.operators.publish import GOLD_TABLE
from itinera.plans import dashboard, series
from itinera.scale.frames import literal_frame
from itinera.sources.layers import GOLD, Layers
from tests import samples
from tests.comparing import assert_rows, assert_tables_equal
from tests.samples import month

QUOTED_DESTINATION = 'Alba, "la Bélle"'
METRIC_COLUMNS = "marketing_priority forecasted_demand weather_penalty quality_score campaign_efficiency sentiment_score"
ROWS = [
    ("Ost", QUOTED_DESTINATION, 0.75, 1000, 0, 0.9, 3, 0.5),
    ("Ost", "Bora", 0.25, 500, 0.25, 0.5, 0, 0),
    ("Ost", "Storm", 0.9, 9000, 0.7, 0.8, 5, 0.1),
    ("West", None, 0.25, 700, 0.24, 0.75, 1, -0.5),
    ("West", "Cima", None, None, 0, None, 0, 0),
    (None, "Nowhere", 1, 100, 0, 0.1, 0, 0),
]


@pytest.fixture(scope="module")
def gold(spark):
    schema = "country string, destination string, " + ", ".join(
        f"{name} double" for name in METRIC_COLUMNS.split()
    )
    df = literal_frame(spark, ROWS, schema).withColumns(
        {
            "destination_original": lit("City_1"),
            "visitors": col("forecasted_demand"),
            "demand_growth": when(col("country") == "Ost", 0.05).otherwise(-0.03),
            "business_rule_weather_ok": col("weather_penalty") < 0.65,
        }
    )
    return df.withColumns(
        {name: lit(2.0) for name in GOLD_COLUMNS if name not in df.columns}
    )


@pytest.fixture(scope="module")
def folders(spark, gold, tmp_path_factory) -> tuple[str, str]:
    """Write the sources and the gold table, and return the source directory and the layer store root.

    The budget for two countries is 87,500, allocated by priority as 52,500, 17,500 and 17,500.
    """
    selections = [
        (1, ["Ost", "West", "Ost"], [], "All", None, month(0), 70_000),
        (2, ["Ost", "West"], ["Moderate"], "Premium", month(9), month(9), 350_000),
        (-300, ["Ost"], ["Favorable", "Risky"], "High ROI", month(9), month(8), 25_000),
        (4, [], [], "All", None, None, 350_000),
    ]
    market_rows = samples.make_monthly_market_rows(Ost=range(0, 110, 10))
    source_dir = samples.write_sources(
        tmp_path_factory.mktemp("selections"),
        dashboard_selections=selections,
        market_signals=market_rows,
    )
    layers = Layers(spark, tmp_path_factory.mktemp("stored"))
    layers.write(GOLD, GOLD_TABLE, gold)
    return source_dir, layers.root


def test_country_features_include_all_weather_conditions(spark, gold, monkeypatch):
    monkeypatch.setattr(series, "gold_table", lambda *_: gold)
    assert_rows(
        series.country_features(spark, "unused"),
        ("Ost", 10_500, 2, 2, 2, 0.2, 0.95 / 3, 6, 1.9 / 3),
        ("West", 700, 2, 2, 2, -0.25, 0.12, 4, 0.25),
    )


def test_default_view_overview(spark, folders):
    expected_options = [
        ("Ost", 1, True, True, month(8), month(9)),
        ("West", 2, True, False, month(8), month(9)),
    ]
    assert_rows(dashboard.filter_options(spark, *folders), *expected_options)
    expected_countries = [
        ("Ost", 1500, 0.05, 0.5, 2, "Increasing", 1),
        ("West", 700, -0.03, 0.25, 1, "Stable", 2),
    ]
    assert_rows(dashboard.country_summary(spark, *folders), *expected_countries)
    top_df = dashboard.top_destinations(spark, *folders).select(
        "overall_rank", "destination", "weather_tag"
    )
    assert_rows(
        top_df,
        (1, QUOTED_DESTINATION, "green"),
        (2, None, "green"),
        (3, "Bora", "orange"),
    )


def test_recommendation_cards(spark, folders):
    assert_rows(
        dashboard.recommendation_cards(spark, *folders).drop(
            "country", "marketing_priority"
        ),
        (
            "overall",
            QUOTED_DESTINATION,
            1,
            52_500,
            "favorable",
            "positive",
            4,
            87_500,
            1.25 / 3,
        ),
        ("overall", None, 2, 17_500, "favorable", "balanced", 4, 87_500, 1.25 / 3),
        ("overall", "Bora", 3, 17_500, "moderate", "balanced", 4, 87_500, 1.25 / 3),
        ("overall", "Cima", 4, None, "favorable", "balanced", 4, 87_500, 1.25 / 3),
        (
            "country",
            QUOTED_DESTINATION,
            1,
            52_500,
            "favorable",
            "positive",
            2,
            70_000,
            0.5,
        ),
        ("country", "Bora", 2, 17_500, "moderate", "balanced", 2, 70_000, 0.5),
        ("country", None, 1, 17_500, "favorable", "balanced", 2, 17_500, 0.25),
        ("country", "Cima", 2, None, "favorable", "balanced", 2, 17_500, 0.25),
    )


def test_selections_filter_destinations(spark, folders):
    selected_df = dashboard.selection_destinations(spark, *folders).select(
        "selection_id", "destination"
    )
    assert_rows(
        selected_df,
        *((1, row[1]) for row in ROWS[:5]),
        (2, None),
        (-300, QUOTED_DESTINATION),
        (-300, "Storm"),
    )
    top_df = dashboard.selection_top_destinations(spark, *folders).filter(
        "selection_id = 1"
    )
    assert_rows(
        top_df.select("overall_rank", "destination"),
        (1, "Storm"),
        (2, QUOTED_DESTINATION),
        (3, None),
        (4, "Bora"),
    )
    assert_rows(
        dashboard.selection_countries(spark, *folders),
        (1, "Ost", 10_500, 0.05, 1.9 / 3, 3, "Increasing"),
        (1, "West", 700, -0.03, 0.25, 1, "Stable"),
        (2, "West", 700, -0.03, 0.25, 0, "Stable"),
        (-300, "Ost", 10_000, 0.05, 0.825, 2, "Increasing"),
    )


def test_selection_recommendations_stay_within_budget(spark, folders):
    assert_rows(
        dashboard.selection_recommendations(spark, *folders),
        (1, "Ost", QUOTED_DESTINATION, 0.75, 52_500, 52_500),
        (1, "West", None, 0.25, 17_500, 70_000),
        (2, "West", None, 0.25, 17_500, 17_500),
    )
    assert_rows(
        dashboard.selection_overview(spark, *folders),
        (1, 5, 2, 11_200, 2.15 / 4, 2, 70_000),
        (2, 1, 1, 700, 0.25, 1, 17_500),
        (-300, 2, 1, 10_000, 0.825, 0, 0),
        (4, 0, 0, 0, None, 0, 0),
    )
    assert_rows(
        dashboard.selection_cards(spark, *folders),
        (
            1,
            "overall",
            "Ost",
            QUOTED_DESTINATION,
            1,
            0.75,
            52_500,
            "favorable",
            "positive",
            2,
            70_000,
            0.5,
        ),
        (
            1,
            "overall",
            "West",
            None,
            2,
            0.25,
            17_500,
            "favorable",
            "balanced",
            2,
            70_000,
            0.5,
        ),
        (
            1,
            "country",
            "Ost",
            QUOTED_DESTINATION,
            1,
            0.75,
            52_500,
            "favorable",
            "positive",
            1,
            52_500,
            0.75,
        ),
        (
            1,
            "country",
            "West",
            None,
            1,
            0.25,
            17_500,
            "favorable",
            "balanced",
            1,
            17_500,
            0.25,
        ),
        (
            2,
            "overall",
            "West",
            None,
            1,
            0.25,
            17_500,
            "favorable",
            "balanced",
            1,
            17_500,
            0.25,
        ),
        (
            2,
            "country",
            "West",
            None,
            1,
            0.25,
            17_500,
            "favorable",
            "balanced",
            1,
            17_500,
            0.25,
        ),
    )


def test_selection_export_is_idempotent_and_readable(spark, folders, gold):
    dashboard.selection_export(spark, *folders)
    assert_rows(
        dashboard.selection_export(spark, *folders),
        (1, "gold_data", 5, 29, 5, 2.15),
        (2, "gold_data", 1, 29, 1, 0.25),
        (-300, "gold_data", 2, 29, 0, 1.65),
        (4, "gold_data", 0, 29, 0, 0),
        (1, "recommendations", 2, 14, 1, 1),
        (2, "recommendations", 1, 14, 1, 0.25),
        (-300, "recommendations", 0, 14, 0, 0),
        (4, "recommendations", 0, 14, 0, 0),
    )
    layers = Layers(spark, folders[1])
    expected_df = gold.filter(col("destination").isin(QUOTED_DESTINATION, "Storm"))
    assert_tables_equal(
        read_export(layers, "gold_data", -300), expected_df.select(*GOLD_COLUMNS)
    )
    assert read_export(layers, "recommendations", -300).isEmpty()


def test_selection_forecasts(spark, folders):
    expected_rows = [
        (1, "Ost", 8, month(8), 90, 80),
        (1, "Ost", 9, month(9), 100, 90),
        (2, "Ost", 9, month(9), 100, 90),
    ]
    assert_rows(
        dashboard.selection_forecasts(spark, folders[0]),
        *((*row, row[-1] - 20) for row in expected_rows),
    )

    view_df = dashboard.selection_forecast_view(
        spark, *folders, samples.SMALL_SUITE_SETTINGS
    )
    assert_rows(view_df.select(view_df.columns[:6]), *expected_rows)
    for row in view_df.collect():
        assert row.model in ("SARIMAX", "Additive") and row.prediction == pytest.approx(
            row.actual, abs=1
        )
        assert (row.lower_band, row.upper_band) == (
            0.92 * row.prediction,
            1.08 * row.prediction,
        )
        assert 0 <= row.model_mae <= row.model_rmse < 1
