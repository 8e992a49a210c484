"""Scores, recommendations and budgets on small inputs, checked against hand-computed results."""

from __future__ import annotations

from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from itinera.operators import cleaning, recommend, signals
from itinera.operators.selections import Selections, create_selection
from itinera.plans import dashboard, quality, scoring
from tests import samples
from tests.comparing import physical_plan, to_records


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    source_dir = samples.write_sources(
        tmp_path_factory.mktemp("three"),
        destination_names=[("Ost", "City_1", "Alba"), ("Ost", "City_9", "Alba")],
        destinations=[
            (5, "OST", "city_9", "1", "1", "1", "1"),
            (2, "ost", "city_1", "10", "100", "5", "1000"),
            (3, "Ost", "City_2", "6", "300", "3", "500"),
            (4, "West", "City_1", "8", "200", "4", "2000"),
        ],
        market_signals=samples.make_monthly_market_rows(
            Ost=[70, 80, None, 90, 100, 200], Other=[1, 1]
        ),
        reviews=[
            ("Ost", "City_1", "Positive", 5.0),
            ("Ost", "City_9", "odd", None),
            ("Ost", "alba", "neutral", 4.0),
        ],
        external_factors=[
            ("Ost", "City_2", "high", weather) for weather in ["bad"] * 8 + ["average"]
        ]
        + [("Ost", "City_1", "low", "good")],
        campaigns=[
            ("West", "City_1", "1,000", 0.1, 3000, "fail"),
            ("West", "City_1", "unknown", None, 10, "SUCCESS"),
        ],
    )
    return scoring.gold_table(spark, source_dir)


def get_gold_row(gold, country: str, destination: str) -> dict:
    return next(
        row
        for row in to_records(gold)
        if (row["country"], row["destination"]) == (country, destination)
    )


def test_destination_spelling_variants_merge_into_one_row(gold):
    alba = get_gold_row(gold, "Ost", "Alba")
    assert gold.count() == 3
    assert (
        alba["destination_original"],
        alba["review_count"],
        alba["sentiment_score"],
    ) == ("City_1", 3, 0.5)
    assert (alba["demand_ma_3"], alba["demand_growth"], alba["forecasted_demand"]) == (
        90,
        1,
        1350,
    )
    min_demand = 500 * 1.35 * 0.87
    max_demand = 2000 * 0.95
    expected_priority = (
        0.32 * (1350 - min_demand) / (max_demand - min_demand)
        + 0.22
        + 0.18 * 0.75
        + 0.16
    )
    assert alba["marketing_priority"] == pytest.approx(expected_priority)
    assert alba["recommended_budget"] == 77_600


def test_missing_signals_use_defaults(gold):
    west = get_gold_row(gold, "West", "City_1")
    assert (
        west["avg_review_score"],
        west["flight_cost_level"],
        west["weather_penalty"],
    ) == (4, 2, 0.25)
    assert (west["demand_index"], west["demand_growth"]) == (200, 0)
    assert (
        west["historical_budget"],
        west["campaign_efficiency"],
        west["campaign_quality_alerts"],
    ) == (1000, 3, 1)


def test_penalty_at_threshold_fails_weather_rule(gold):
    bad_weather_row = get_gold_row(gold, "Ost", "City_2")
    assert (
        bad_weather_row["weather_penalty"],
        bad_weather_row["business_rule_weather_ok"],
    ) == (0.65, False)


def test_mean_review_score_is_independent_of_row_order(spark):
    orderings = enumerate(permutations([1.1, 2.2, 3.3, 4.07]))
    reviews = [
        ("Ost", f"City_{index}", None, score)
        for index, scores in orderings
        for score in scores
    ]
    names_df = samples.source(spark, "destination_names", [])
    aggregates_df = signals.feed_aggregates(
        "reviews", samples.source(spark, "reviews", reviews), names_df
    )
    (mean,) = {row.avg_review_score for row in aggregates_df.collect()}
    assert mean == pytest.approx(2.6675, rel=1e-15)


def test_country_limit_and_budget_are_configurable(gold):
    weather_ok_df = gold.withColumn("business_rule_weather_ok", lit(True))
    assert recommend.recommend(weather_ok_df).count() == 3
    recommendations_df = recommend.recommend(
        weather_ok_df, max_per_country=1, total_budget=10_000
    )
    # The two priorities are 0.7009 and 0.6515.
    assert {
        row.destination: row.allocated_budget for row in recommendations_df.collect()
    } == {"Alba": 5200, "City_1": 4800}
    reason = get_gold_row(recommendations_df, "Ost", "Alba")["recommendation_reason"]
    assert (
        reason
        == "Demand forecast=1350, quality=1.00, sentiment=0.50, weather penalty=0.00"
    )

    budget_df = recommend.budget_plan(
        recommendations_df, total_budget=1000, ceiling=600
    ).orderBy("plan_position")
    assert [
        (row.running_budget, row.within_ceiling) for row in budget_df.collect()
    ] == [(500, True), (1000, False)]


def test_single_selection_can_be_queried_directly(spark, gold):
    selection = create_selection(
        spark, ["Ost", "West"], weather_bands=["Moderate", "Risky"]
    )
    assert {
        row.destination for row in Selections(selection, gold).destinations().collect()
    } == {"City_1", "City_2"}


def test_empty_sources_give_empty_or_neutral_results(spark, tmp_path):
    source_dir = samples.write_sources(tmp_path)
    assert tuple(dashboard.executive_kpis(spark, source_dir).first()) == (
        0,
        0,
        None,
        0,
        "0",
        "0",
        "n/a",
        "0 EUR",
    )
    assert tuple(scoring.gold_layer(spark, source_dir).first()) == (0, 29, 0, 0, 0)
    profile = quality.quality_summary(spark, source_dir).collect()
    assert len(profile) == 28 and {tuple(row)[3:] for row in profile} == {
        (0, 0, None, 0)
    }
    controls = quality.dataset_controls(spark, source_dir).collect()
    assert [(row.status, row.score_label) for row in controls] == [("Review", None)] * 5
    scores = quality.governance_scorecard(spark, source_dir).collect()
    assert all((row.score is None) == row.measured for row in scores)
    assert {
        tuple(row)[1:] for row in quality.key_coverage(spark, source_dir).collect()
    } == {(0, 0, None)}
    assert {
        tuple(row)[1:]
        for row in quality.approx_key_coverage(spark, source_dir).collect()
    } == {(0, 0, 0, None)}


def test_cleaning_and_aggregation_run_in_the_jvm_and_prune_columns(spark, small_dir):
    sentiment_plan = physical_plan(
        scoring.review_aggregates(spark, small_dir).select("country", "sentiment_score")
    )
    assert (
        "ReadSchema: struct<country:string,destination:string,sentiment:string>"
        in sentiment_plan
    )
    trend_plan = physical_plan(
        signals.market_trend(
            cleaning.clean_market(samples.source(spark, "market_signals", []))
        )
    )
    for operator in ("Python", "CartesianProduct", "NestedLoop", "SinglePartition"):
        assert operator not in sentiment_plan + trend_plan
