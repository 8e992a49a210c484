"""Build the dashboard tables from gold rows or recommendations, with any filters already applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    when,
)

from itinera.functions.labels import NOT_AVAILABLE, compact, format_percent
from itinera.functions.numeric import total
from itinera.operators.cleaning import KEY_COLUMNS
from itinera.operators.gold import MAX_WEATHER_PENALTY, priority_order
from itinera.scale.frames import union_by_name
from itinera.scale.ordering import top_per_group, top_ranked, with_position
from itinera.sources.storage import stage

TOP_COUNTRIES = 10
TOP_DESTINATIONS = 8
CARDS_PER_LIST = 5
# Absolute growth up to this value is classified as stable.
STABLE_GROWTH_THRESHOLD = 0.03
# Weather penalties below this value are displayed as good weather.
FAIR_WEATHER_THRESHOLD = 0.25

TILE_COLUMNS = (
    *KEY_COLUMNS,
    "marketing_priority",
    "forecasted_demand",
    "weather_penalty",
    "campaign_efficiency",
)


def default_view(gold: DataFrame) -> DataFrame:
    """Apply the default dashboard filters: weather-safe destinations with a non-null country."""
    return gold.filter(
        isnotnull("country") & (col("weather_penalty") < MAX_WEATHER_PENALTY)
    )


def growth_status(growth: Column) -> Column:
    """Classify growth as Increasing, Decreasing or Stable, rounding to nine decimals to ignore floating-point error."""
    growth = F.round(growth, 9)
    return (
        when(growth > STABLE_GROWTH_THRESHOLD, "Increasing")
        .when(growth < -STABLE_GROWTH_THRESHOLD, "Decreasing")
        .otherwise("Stable")
    )


def weather_tag(penalty: Column) -> Column:
    """Map a weather penalty to a green, orange or red tag."""
    return (
        when(penalty < FAIR_WEATHER_THRESHOLD, "green")
        .when(penalty < MAX_WEATHER_PENALTY, "orange")
        .otherwise("red")
    )


def filter_options(gold: DataFrame, history: DataFrame) -> DataFrame:
    """Return the sorted country options and the overall holdout range, from ``test_start`` and ``test_end``."""
    holdout_ranges = stage(history.select("country", "test_start", "test_end"))
    first_period, last_period = holdout_ranges.agg(
        F.min("test_start").cast("string"), F.max("test_end").cast("string")
    ).first()
    # A country has a recommendation if any of its destinations is weather-safe, so no ranking is needed.
    countries = (
        gold.dropna(subset="country")
        .groupBy("country")
        .agg(bool_or("business_rule_weather_ok").alias("has_recommendation"))
        .join(holdout_ranges, "country", "left")
    )
    return with_position(countries, ["country"], "list_position", start=1).select(
        "country",
        col("list_position").cast("int"),
        "has_recommendation",
        isnotnull("test_start").alias("has_forecast"),
        lit(first_period).cast("date").alias("first_period"),
        lit(last_period).cast("date").alias("last_period"),
    )


def country_summary(view: DataFrame, top_n: int = TOP_COUNTRIES) -> DataFrame:
    """Aggregate destinations by country, adding a growth status and a rank for the ``top_n`` largest markets."""
    countries = stage(
        view.groupBy("country").agg(
            total("forecasted_demand").alias("forecasted_demand"),
            avg("demand_growth").alias("demand_growth"),
            avg("marketing_priority").alias("recommendation_score"),
            count("destination").alias("destination_count"),
        )
    )
    top_markets = top_ranked(
        countries, [desc("forecasted_demand"), "country"], top_n, "top_rank"
    )
    with_status = countries.withColumn(
        "growth_status", growth_status(col("demand_growth"))
    )
    return with_status.join(
        top_markets.select("country", "top_rank"), "country", "left"
    )


def executive_kpis(view: DataFrame, budget_plan: DataFrame) -> DataFrame:
    """Compute the four headline KPIs and their labels from the view and the funded rows of the budget plan."""
    kpis = view.agg(
        count("*").alias("destination_count"),
        total("forecasted_demand").alias("forecasted_demand"),
        avg("marketing_priority").alias("average_score"),
    )
    budget = lit(
        budget_plan.filter("within_ceiling").agg(total("planned_budget")).first()[0]
    )
    return kpis.withColumns(
        {
            "marketing_budget": budget,
            "destination_label": compact(col("destination_count")),
            "demand_label": compact(col("forecasted_demand")),
            "score_label": coalesce(
                format_percent(col("average_score")), lit(NOT_AVAILABLE)
            ),
            "budget_label": compact(budget, " EUR"),
        }
    )


def top_destinations(view: DataFrame, top_n: int = TOP_DESTINATIONS) -> DataFrame:
    """Return the ``top_n`` destinations by marketing priority, each with its weather tag."""
    ranked = top_ranked(
        view.dropna(subset="marketing_priority"),
        priority_order(),
        top_n,
        "overall_rank",
    )
    return ranked.select(
        "overall_rank",
        *TILE_COLUMNS,
        weather_tag(col("weather_penalty")).alias("weather_tag"),
    )


def recommendation_cards(
    recommendations: DataFrame, top_n: int = CARDS_PER_LIST, within: Sequence[str] = ()
) -> DataFrame:
    """Build cards for the top recommendations overall and per country, with labels and list-level aggregates.

    Separate lists are built for each group defined by the ``within`` columns.
    """
    if within:
        top_overall = top_per_group(
            recommendations, within, priority_order(), top_n, "card_position"
        )
    else:
        top_overall = top_ranked(
            recommendations, priority_order(), top_n, "card_position"
        )
    top_by_country = top_per_group(
        recommendations, [*within, "country"], priority_order(), top_n, "card_position"
    )
    return union_by_name(
        [
            _build_cards(top_overall, within, "overall", []),
            _build_cards(top_by_country, within, "country", ["country"]),
        ]
    )


def _build_cards(
    ranked: DataFrame, within: Sequence[str], scope: str, list_keys: Sequence[str]
) -> DataFrame:
    list_window = Window.partitionBy(*within, *list_keys)
    return ranked.select(
        *within,
        lit(scope).alias("scope"),
        *KEY_COLUMNS,
        "card_position",
        "marketing_priority",
        "planned_budget",
        when(col("weather_penalty") < FAIR_WEATHER_THRESHOLD, "favorable")
        .otherwise("moderate")
        .alias("weather_label"),
        when(col("sentiment_score") > 0, "positive")
        .otherwise("balanced")
        .alias("sentiment_label"),
        count("*").over(list_window).cast("int").alias("list_size"),
        coalesce(F.sum("planned_budget").over(list_window), lit(0.0)).alias(
            "list_budget"
        ),
        avg("marketing_priority").over(list_window).alias("list_score"),
    )
