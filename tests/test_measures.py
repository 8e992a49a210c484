"""Tests for scores, aggregates, window features and profiles, using synthetic rows and hand-computed results."""

from __future__ import annotations

import math

import pytest

from itinera.plans import exploration, processing, quality, scoring, series
from tests import samples
from tests.comparing import assert_rows
from tests.samples import month


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory) -> str:
    return samples.write_sources(
        tmp_path_factory.mktemp("measures"),
        destinations=[
            (1, "Ost", "A", "10", "100", "5", "3000"),
            (2, "Ost", "B", "6", "200", "3", "1000"),
            (3, "West", "C", "2", "100", "4", "2000"),
            (4, "OST", "a", "1", "tbd", None, "1"),
        ],
        market_signals=[
            *samples.make_monthly_market_rows(Ost=[100, 110], West=[100, 50]),
            (9, "Ost", "never", "1"),
        ],
        reviews=[
            *[("Ost", "A", "positive", 5.0)] * 2,
            ("ost", "A", "Positive", 5.0),
            ("Ost", "A", "neutral", None),
            ("West", "C", "neutral", 4.0),
        ],
        external_factors=[
            ("Ost", "B", "low", "bad"),
            ("Ost", "B", "HIGH", "average"),
            ("Ost", "B", "high", None),
            ("Ost", "B", "steep", "foggy"),
            ("West", "C", None, "good"),
        ],
        campaigns=[
            ("Ost", "A", "1,000", 0.1, 3000, "SUCCESS"),
            ("Ost", "A", "500", 0.3, -500, "success"),
            ("Ost", "A", "unknown", None, 200, "FAIL"),
            ("West", "C", "0", None, None, "FAIL"),
        ],
    )


def test_external_aggregates_ignore_unknown_levels_except_in_bad_weather_share(
    spark, source_dir
):
    assert_rows(
        scoring.external_aggregates(spark, source_dir),
        ("Ost", "B", (1 + 3 + 3) / 3, (0.7 + 0.25) / 2, 1 / 4),
        ("West", "C", None, 0.0, 0.0),
    )


def test_campaign_aggregates_ignore_nulls_per_metric(spark, source_dir):
    metric_cols = [
        "historical_budget",
        "avg_conversion_rate",
        "avg_roi",
        "campaign_efficiency",
        "campaign_quality_alerts",
    ]
    assert_rows(
        scoring.campaign_aggregates(spark, source_dir).select(
            "destination", *metric_cols
        ),
        ("A", 1500.0, 0.2, (3000 - 500 + 200) / 3, (3 - 1) / 2, 2),
        ("C", 0.0, None, None, None, 0),
    )


def test_gold_table_scores(spark, source_dir):
    # A has no weather observations, so it gets the default penalty of 0.25. C's market growth of -50% is clipped to -25%.
    demand = {"A": 3000 * 1.1 * 0.95, "B": 1000 * 1.1 * 0.905, "C": 2000 * 0.75}
    scaled_demand_c = (demand["C"] - demand["B"]) / (demand["A"] - demand["B"])
    priority = {
        "A": 0.32 + 0.22 + 0.18 * 0.875 + 0.16 + 0.12 - 0.18 * 0.25,
        "B": 0.18 * 0.5 + 0.16 / 8 - 0.18 * 0.475,
        "C": 0.32 * scaled_demand_c + 0.22 * 0.5 + 0.18 * 0.5,
    }
    score_cols = [
        "quality_score",
        "tourism_score",
        "forecasted_demand",
        "marketing_priority",
        "recommended_budget",
    ]
    assert_rows(
        scoring.gold_table(spark, source_dir).select("bad_weather_share", *score_cols),
        (0.0, 1.0, 1.0, demand["A"], priority["A"], 94_900.0),
        (0.25, 0.0, 0.35 / 2 + 0.25, demand["B"], priority["B"], 26_800.0),
        (0.0, 0.5, 0.25 / 2 + 0.15 / 4, demand["C"], priority["C"], 45_700.0),
    )


def test_row_duplicate_and_null_counts_before_and_after_cleaning(spark, source_dir):
    assert_rows(
        processing.processed_layer(spark, source_dir),
        ("destinations", 4, 3, 0, 0, 1, 0),
        ("market", 5, 4, 0, 0, 0, 0),
        ("reviews", 5, 5, 1, 2, 1, 1),
        ("external", 5, 5, 0, 0, 2, 2),
        ("campaigns", 4, 4, 0, 0, 3, 4),
    )


def test_quality_summary_profiles_cleaned_campaigns(spark, source_dir):
    profile_df = quality.quality_summary(spark, source_dir).filter(
        "dataset = 'campaigns'"
    )
    assert_rows(
        profile_df.select(
            "column_name", "row_count", "missing", "missing_rate", "unique_values"
        ),
        *(
            (name, 4, 0, 0.0, 2)
            for name in ("country", "destination", "destination_original", "status")
        ),
        ("campaign_budget", 4, 1, 0.25, 3),
        ("conversion_rate", 4, 2, 0.5, 2),
        ("roi", 4, 1, 0.25, 3),
        ("campaign_contradiction", 4, 0, 0.0, 2),
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_lags_and_rolling_stats_are_row_based_and_exclude_current_row(
    request, session, tmp_path
):
    # Row n has the value 10 * n, and two months are missing. The variance of k consecutive values is 100 * k * (k + 1) / 12.
    market_rows = samples.make_monthly_market_rows(
        Ost=[*range(0, 200, 10), None, None, *range(200, 400, 10)]
    )
    source_dir = samples.write_sources(tmp_path, market_signals=market_rows)
    features_df = series.demand_windows(request.getfixturevalue(session), source_dir)
    sample_df = features_df.filter("time_index IN (0, 1, 7, 39)").cache()
    assert_rows(
        sample_df.select(
            "target_next_period", *(f"lag_{offset}" for offset in (1, 2, 3, 7, 14, 30))
        ),
        (10, None, None, None, None, None, None),
        (20, 0, None, None, None, None, None),
        (80, 60, 50, 40, 0, None, None),
        (None, 380, 370, 360, 320, 250, 90),
    )
    mean_cols = [f"rolling_mean_{window_size}" for window_size in (3, 7, 14, 30)]
    std_7, std_30 = (
        10 * math.sqrt(window_size * (window_size + 1) / 12) for window_size in (7, 30)
    )
    assert_rows(
        sample_df.select(
            *mean_cols,
            "rolling_std_7",
            "rolling_std_30",
            "rolling_min_30",
            "rolling_max_30",
        ),
        (None, None, None, None, None, None, None, None),
        (0, 0, 0, 0, None, None, 0, 0),
        (50, 30, 30, 30, std_7, std_7, 0, 60),
        (370, 350, 315, 235, std_7, std_30, 90, 380),
    )
    sample_df.unpersist()


def test_holdout_is_last_20_percent_of_labeled_periods(spark, tmp_path):
    market_rows = samples.make_monthly_market_rows(
        Ost=range(11), Early=range(4), Late=[None] * 8 + [1, 2]
    )
    assert_rows(
        series.holdout_split(
            spark, samples.write_sources(tmp_path, market_signals=market_rows)
        ),
        (month(8), month(0), month(7), month(8), month(9), 8 + 3, 2 + 1, 2, 2),
    )


def test_quartiles_are_interpolated_and_whiskers_end_at_observed_values(
    spark, tmp_path
):
    # The quartiles fall at zero-based ranks 1.75, 3.5 and 5.25, which puts the outlier fences at -2.5 and 11.5.
    costs = ["-20", "2", "3", "4", "5", "6", "7", "33", "tbd"]
    destinations = [
        (index, "Ost", f"City_{index}", None, cost, None, None)
        for index, cost in enumerate(costs)
    ]
    source_dir = samples.write_sources(tmp_path, destinations=destinations)
    quartiles = (2.75, 4.5, 6.25)
    stddev = math.sqrt((25**2 + 9 + 4 + 1 + 0 + 1 + 4 + 28**2) / 7)
    summary_df = exploration.destination_describe(spark, source_dir).filter(
        "column_name = 'cost'"
    )
    assert_rows(summary_df, ("cost", 8, 5.0, stddev, -20.0, *quartiles, 33.0))
    box_stats_df = exploration.destination_box_stats(spark, source_dir).filter(
        "column_name = 'cost'"
    )
    assert_rows(box_stats_df, ("cost", *quartiles, 2.0, 7.0, 1, 1))
