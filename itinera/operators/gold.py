"""Build the gold table: one row per destination in the master list, with its signals and scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    struct,
    try_divide,
)

from itinera.functions.numeric import (
    sum_columns,
    clip,
    min_max_scale,
    null_count,
    to_hundreds,
    total,
)
from itinera.operators import cleaning, signals
from itinera.operators.cleaning import MEASURE_COLUMNS, KEY_COLUMNS
from itinera.scale.joins import fits_broadcast, lookup_join
from itinera.scale.quantiles import fill_with_medians
from itinera.sources.storage import stage

SIGNAL_COLUMNS = (
    *KEY_COLUMNS,
    *MEASURE_COLUMNS,
    "destination_original",
    "review_count",
    "avg_review_score",
    "sentiment_score",
    "flight_cost_level",
    "weather_penalty",
    "bad_weather_share",
    "historical_budget",
    "avg_conversion_rate",
    "avg_roi",
    "campaign_efficiency",
    "campaign_quality_alerts",
    *signals.TREND_COLUMNS,
)
GOLD_COLUMNS = (
    *SIGNAL_COLUMNS,
    "quality_score",
    "tourism_score",
    "attractiveness_cost_ratio",
    "forecasted_demand",
    "marketing_priority",
    "recommended_budget",
    "business_rule_weather_ok",
)

# Defaults for missing signals: medium fares, average weather, and zero for everything else.
SIGNAL_DEFAULTS = {
    "review_count": 0,
    "sentiment_score": 0.0,
    "flight_cost_level": 2.0,
    "weather_penalty": 0.25,
    "bad_weather_share": 0.0,
    "historical_budget": 0.0,
    "avg_conversion_rate": 0.0,
    "avg_roi": 0.0,
    "campaign_efficiency": 0.0,
    "campaign_quality_alerts": 0,
    "demand_growth": 0.0,
}
# Imputed with the median across all destinations when a country has no time series.
MEDIAN_FILLED = ("demand_index", "demand_lag_1", "demand_ma_3")

# Only destinations with a weather penalty below this threshold are eligible for promotion.
MAX_WEATHER_PENALTY = 0.65
# Month-over-month growth is noisy, so clip it to this range when forecasting demand.
GROWTH_RANGE = (-0.25, 0.35)
# Fraction of demand lost per unit of weather penalty.
WEATHER_DEMAND_LOSS = 0.2
# Recommended budget at priority 0, and the additional amount at priority 1.
BASE_BUDGET, PRIORITY_BUDGET = 25_000, 75_000

# Component weights for the three scores.
QUALITY_WEIGHTS = {"rating": 0.55, "avg_review_score": 0.45}
TOURISM_WEIGHTS = {
    "attractiveness": 0.35,
    "visitors": 0.25,
    "demand_index": 0.25,
    "review_count": 0.15,
}
PRIORITY_WEIGHTS = {
    "forecasted_demand": 0.32,
    "quality_score": 0.22,
    "sentiment_score": 0.18,
    "attractiveness_cost_ratio": 0.16,
    "campaign_efficiency": 0.12,
    "weather_penalty": -0.18,
}
# Components without a natural range, which are min-max scaled across all destinations.
_RESCALED_COLUMNS = (
    *QUALITY_WEIGHTS,
    *TOURISM_WEIGHTS,
    "forecasted_demand",
    "attractiveness_cost_ratio",
    "campaign_efficiency",
)


def attach_signals(
    destinations: DataFrame, tallies: DataFrame, trend: DataFrame
) -> DataFrame:
    """Enrich clean destinations with feed measures and country trends, filling missing values with defaults.

    The partial aggregates of all three feeds (``tallies``) are merged to one row per key first, so the join preserves
    the row count. Both steps use a struct key, which makes the join null-safe and lets it reuse the merge's shuffle.
    """
    join_key = struct(*KEY_COLUMNS).alias("key")
    destinations = destinations if fits_broadcast(trend) else stage(destinations)
    master_df = lookup_join(destinations, trend, ["country"]).select("*", join_key)
    joined_df = master_df.join(
        tallies.groupBy(join_key).agg(*signals.partial_sum_exprs(tallies)),
        "key",
        "left",
    )
    enriched_df = (
        joined_df.withColumns(
            signals.review_measures()
            | signals.external_measures()
            | signals.campaign_measures()
        )
        .withColumn("avg_review_score", coalesce("avg_review_score", "rating"))
        .fillna(SIGNAL_DEFAULTS)
    )
    return fill_with_medians(stage(enriched_df.select(*SIGNAL_COLUMNS)), MEDIAN_FILLED)


def signals_from_raw(
    raw_dfs: Mapping[str, DataFrame],
    names_df: DataFrame,
    market: DataFrame | None = None,
) -> DataFrame:
    """Run ``attach_signals`` on the five raw datasets, pre-aggregating the feeds before cleaning their keys.

    Pass an already cleaned ``market`` to avoid cleaning it again.
    """
    return attach_signals(
        cleaning.clean_destinations(raw_dfs["destinations"], names_df),
        signals.aggregate_raw_feeds(raw_dfs, names_df),
        signals.market_trend(
            cleaning.clean_market(raw_dfs["market"]) if market is None else market
        ),
    )


def signals_from_clean(
    clean_dfs: Mapping[str, DataFrame], tallies: DataFrame | None = None
) -> DataFrame:
    """Run ``attach_signals`` on the five clean datasets, reusing the partial aggregates in ``tallies`` if given."""
    tallies = (
        signals.aggregate_clean_feeds(clean_dfs, merged=False)
        if tallies is None
        else tallies
    )
    return attach_signals(
        clean_dfs["destinations"], tallies, signals.market_trend(clean_dfs["market"])
    )


def score(destination_signals: DataFrame) -> DataFrame:
    """Add the scores, forecasted demand, recommended budget and weather eligibility flag.

    Scores are relative: one pass computes the min and max of each component, and the rest is row-level arithmetic.
    """
    penalty = col("weather_penalty")
    growth = clip(col("demand_growth"), *GROWTH_RANGE)
    df = destination_signals.withColumns(
        {
            "attractiveness_cost_ratio": try_divide("attractiveness", "cost"),
            "forecasted_demand": col("visitors")
            * (1 + growth)
            * (1 - WEATHER_DEMAND_LOSS * penalty),
            "business_rule_weather_ok": penalty < MAX_WEATHER_PENALTY,
        }
    )
    bounds = df.selectExpr(
        *(f"array(min({name}), max({name})) AS {name}" for name in _RESCALED_COLUMNS)
    ).first()
    components = {
        name: min_max_scale(col(name), *bounds[name]) for name in _RESCALED_COLUMNS
    } | {
        "quality_score": col("quality_score"),
        "sentiment_score": (col("sentiment_score") + 1) / 2,
        "weather_penalty": penalty,
    }

    def weighted_sum(weights: Mapping[str, float]) -> Column:
        return sum_columns(
            weight * components[name] for name, weight in weights.items()
        )

    return (
        df.withColumns(
            {
                "quality_score": weighted_sum(QUALITY_WEIGHTS),
                "tourism_score": weighted_sum(TOURISM_WEIGHTS),
            }
        )
        .withColumn("marketing_priority", clip(weighted_sum(PRIORITY_WEIGHTS), 0, 1))
        .withColumn(
            "recommended_budget",
            to_hundreds(BASE_BUDGET + PRIORITY_BUDGET * col("marketing_priority")),
        )
        .select(*GOLD_COLUMNS)
    )


def priority_order() -> list[Column]:
    """Return the sort order: priority and forecasted demand descending, then the key as a deterministic tiebreaker."""
    return [
        desc_nulls_last("marketing_priority"),
        desc_nulls_last("forecasted_demand"),
        *(asc_nulls_last(name) for name in KEY_COLUMNS),
    ]


def summarize_gold(gold: DataFrame) -> DataFrame:
    """Return a single-row summary of a gold table: row, column, null and distinct key counts."""
    return gold.agg(
        count("*").alias("row_count"),
        lit(len(gold.columns)).alias("column_count"),
        total(null_count(gold.columns)).alias("missing_cells"),
        count_distinct("country").alias("unique_countries"),
        count_distinct("destination").alias("unique_destinations"),
    )
