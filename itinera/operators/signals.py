"""Compute per-destination signals from the feeds and per-country trends from the market data.

Feeds are first reduced to partial aggregates (``tallies``): sums and counts per key. These merge in any order, so they
can be computed per raw key before any key cleaning or join, and a stream can merge each micro-batch into stored state.
Map-side aggregation emits one row per raw key per task, no matter how many rows a destination has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    expr,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from itinera.functions.numeric import array_mean, map_category_to_value
from itinera.operators.cleaning import FEED_VALUE_CLEANERS, KEY_COLUMNS, resolve_keys
from itinera.scale.frames import alias_columns, union_by_name
from itinera.scale.ordering import top_per_group
from itinera.sources.tables import ROW_SEQ

# Numeric encodings of the categorical levels.
SENTIMENT_VALUES = {"negative": -1, "neutral": 0, "positive": 1}
FLIGHT_COST_VALUES = {"low": 1, "medium": 2, "high": 3}
# Penalties 0, 0.25 and 0.7 scaled by 100. Integer sums are exact, so threshold checks do not depend on row order.
WEATHER_PENALTY_POINTS = {"good": 0, "average": 25, "bad": 70}

TREND_COLUMNS = ("demand_index", "demand_lag_1", "demand_ma_3", "demand_growth")
# The trend needs the latest row of a series and the three before it.
TREND_ROWS = 4

_COARSE_STEP = 2.0**-20


def to_partial_aggregates(feed: str, df: DataFrame) -> DataFrame:
    """Map each feed row to its contribution to its key's partial aggregates. Values must already be clean."""
    return df.select(*KEY_COLUMNS, *alias_columns(_PARTIAL_BUILDERS[feed]()))


def partial_sum_exprs(tallies: DataFrame) -> list[Column]:
    """Return the sum expressions that merge partial aggregates."""
    return [
        expr(f"sum({name}) AS {name}")
        for name in tallies.columns
        if name not in KEY_COLUMNS
    ]


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per key."""
    return tallies.groupBy(*KEY_COLUMNS).agg(*partial_sum_exprs(tallies))


def aggregate_clean_feeds(
    clean_dfs: Mapping[str, DataFrame], *, merged: bool = True
) -> DataFrame:
    """Union the partial aggregates of the feeds present in ``clean_dfs``.

    Callers that aggregate by key afterwards can pass ``merged=False`` to skip the per-feed merge and save a shuffle.
    """
    partial_dfs = [
        to_partial_aggregates(feed, clean_dfs[feed])
        for feed in FEED_VALUE_CLEANERS
        if feed in clean_dfs
    ]
    return union_by_name(map(merge_tallies, partial_dfs) if merged else partial_dfs)


def aggregate_raw_feeds(
    raw_dfs: Mapping[str, DataFrame], names_df: DataFrame
) -> DataFrame:
    """Union the partial aggregates of the feeds present in ``raw_dfs`` and resolve them to canonical keys."""
    cleaned_dfs = {
        feed: cleaner(raw_dfs[feed])
        for feed, cleaner in FEED_VALUE_CLEANERS.items()
        if feed in raw_dfs
    }
    return resolve_aggregate_keys(aggregate_clean_feeds(cleaned_dfs), names_df)


def resolve_aggregate_keys(partials_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Replace the raw keys of partial aggregates with their canonical keys."""
    return resolve_keys(partials_df, names_df, grouped=True).select(
        *partials_df.columns
    )


def review_measures() -> dict[str, Column]:
    """Return expressions for review count, mean score and mean sentiment over merged aggregates."""
    return {
        "review_count": col("review_rows"),
        "avg_review_score": _exact_mean("score"),
        "sentiment_score": _mean("sentiment"),
    }


def external_measures() -> dict[str, Column]:
    """Return expressions for fare level, weather penalty and bad weather share over merged aggregates."""
    return {
        "flight_cost_level": _mean("fare"),
        "weather_penalty": try_divide("weather_sum", col("weather_count") * 100),
        "bad_weather_share": try_divide("bad_weather_rows", "external_rows"),
    }


def campaign_measures() -> dict[str, Column]:
    """Return expressions for spend, conversion rate, ROI, efficiency and quality alerts over merged aggregates."""
    return {
        "historical_budget": coalesce("budget_sum", lit(0.0)),
        "avg_conversion_rate": _mean("conversion"),
        "avg_roi": _mean("roi"),
        "campaign_efficiency": _exact_mean("efficiency"),
        "campaign_quality_alerts": col("contradictions"),
    }


FEED_MEASURES = {
    "reviews": review_measures,
    "external": external_measures,
    "campaigns": campaign_measures,
}


def feed_aggregates(feed: str, raw_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Compute one raw feed's measures per destination, including destinations missing from the master list."""
    measures = FEED_MEASURES[feed]()
    return (
        merge_tallies(aggregate_raw_feeds({feed: raw_df}, names_df))
        .withColumns(measures)
        .select(*KEY_COLUMNS, *measures)
    )


def recent_demand(market_df: DataFrame, num_rows: int = TREND_ROWS) -> DataFrame:
    """Collect each country's latest ``num_rows`` clean market rows into a ``recent`` array, oldest first."""
    latest_df = top_per_group(
        market_df, ["country"], [desc("month"), desc(ROW_SEQ)], num_rows, "_age"
    )
    recent = sort_array(collect_list(struct("month", ROW_SEQ, "demand_index")))
    return latest_df.groupBy("country").agg(recent.alias("recent"))


def trend_measures() -> dict[str, Column]:
    """Return expressions over ``recent_demand`` for the latest month, demand, lag, prior moving average and growth."""
    demand = col("recent.demand_index")
    latest = element_at(demand, -1)
    previous = try_element_at(demand, lit(-2))
    return {
        "month": element_at("recent.month", -1),
        "demand_index": latest,
        "demand_lag_1": previous,
        "demand_ma_3": array_mean(F.slice(demand, 1, size(demand) - 1)),
        "demand_growth": try_divide(latest - previous, previous),
    }


def market_trend(market_df: DataFrame) -> DataFrame:
    """Compute each country's demand trend from the clean market data. Moving averages never span countries."""
    return recent_demand(market_df).withColumns(trend_measures()).drop("recent")


def _review_partials() -> dict[str, Column]:
    sentiment = map_category_to_value(col("sentiment"), SENTIMENT_VALUES)
    score_partials = _exact_mean_partials("score", col("score"))
    return {
        "review_rows": lit(1),
        **_mean_partials(sentiment=sentiment),
        **score_partials,
    }


def _external_partials() -> dict[str, Column]:
    weather = col("weather")
    fare = map_category_to_value(col("flight_price"), FLIGHT_COST_VALUES)
    penalty = map_category_to_value(weather, WEATHER_PENALTY_POINTS)
    return {
        "external_rows": lit(1),
        "bad_weather_rows": weather.eqNullSafe("bad").cast("int"),
        **_mean_partials(fare=fare, weather=penalty),
    }


def _campaign_partials() -> dict[str, Column]:
    budget = col("campaign_budget")
    roi = col("roi").cast("double")
    return {
        "contradictions": col("campaign_contradiction").cast("int"),
        "budget_sum": budget,
        **_mean_partials(conversion=col("conversion_rate"), roi=roi),
        **_exact_mean_partials("efficiency", when(budget > 0, roi / budget)),
    }


_PARTIAL_BUILDERS = {
    "reviews": _review_partials,
    "external": _external_partials,
    "campaigns": _campaign_partials,
}


def _mean_partials(**values: Column) -> dict[str, Column]:
    sums = {f"{name}_sum": value for name, value in values.items()}
    return sums | {
        f"{name}_count": value.isNotNull().cast("int") for name, value in values.items()
    }


def _exact_mean_partials(name: str, value: Column) -> dict[str, Column]:
    """Build partial aggregates for an order-independent mean, so destinations with equal inputs tie on priority.

    The value is split into a coarse part and a remainder. Each has few enough significant digits for floating-point
    sums of typical size to be exact.
    """
    remainder = value % _COARSE_STEP
    return {
        f"{name}_sum": value - remainder,
        f"{name}_rest": remainder,
        f"{name}_count": value.isNotNull().cast("int"),
    }


def _exact_mean(name: str) -> Column:
    return try_divide(col(f"{name}_sum") + col(f"{name}_rest"), f"{name}_count")


def _mean(name: str) -> Column:
    return try_divide(f"{name}_sum", f"{name}_count")
