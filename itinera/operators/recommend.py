"""Select the destinations to promote and allocate the marketing budget among them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from itinera.functions.labels import format_fixed
from itinera.functions.numeric import to_hundreds
from itinera.operators.cleaning import KEY_COLUMNS
from itinera.operators.gold import priority_order
from itinera.scale.frames import union_by_name
from itinera.scale.ordering import top_per_group, with_running_total
from itinera.sources.storage import stage

MAX_PER_COUNTRY = 5
TOTAL_BUDGET = 350_000.0
# The total budget assumes a portfolio of eight countries; other portfolio sizes scale proportionally.
BUDGET_PER_COUNTRY = TOTAL_BUDGET / 8

_PASSTHROUGH_COLUMNS = (
    *KEY_COLUMNS,
    "destination_original",
    "rank_country",
    "marketing_priority",
    "forecasted_demand",
    "quality_score",
    "sentiment_score",
    "weather_penalty",
    "campaign_efficiency",
)
RECOMMENDATION_COLUMNS = (
    *_PASSTHROUGH_COLUMNS,
    "budget_weight",
    "allocated_budget",
    "recommendation_reason",
)

# Template for the recommendation reason, and the decimal places of each metric in it.
REASON_TEMPLATE = "Demand forecast=%s, quality=%s, sentiment=%s, weather penalty=%s"
REASON_DECIMALS = {
    "forecasted_demand": 0,
    "quality_score": 2,
    "sentiment_score": 2,
    "weather_penalty": 2,
}
_REASON_TOLERANCE = 1e-8


def recommend(
    gold: DataFrame,
    max_per_country: int = MAX_PER_COUNTRY,
    total_budget: float = TOTAL_BUDGET,
) -> DataFrame:
    """Select the top weather-safe destinations per country and allocate the budget in proportion to priority.

    Allocations are rounded to hundreds, so they may not sum to exactly ``total_budget``.
    """
    eligible_df = gold.filter(
        col("country").isNotNull() & col("business_rule_weather_ok")
    )
    ranked_df = top_per_group(
        eligible_df, ["country"], priority_order(), max_per_country, "rank_country"
    )
    selected_df = stage(ranked_df.select(*_PASSTHROUGH_COLUMNS))
    priority_sum = selected_df.agg(F.sum("marketing_priority")).first()[0]
    weight = try_divide("marketing_priority", lit(priority_sum))
    return selected_df.withColumns(
        {
            "budget_weight": weight,
            "allocated_budget": to_hundreds(total_budget * weight),
            "recommendation_reason": _format_reason(),
        }
    )


def portfolio_budget(recommendations: DataFrame) -> float:
    """Return the total budget scaled to the number of countries with a recommendation."""
    return BUDGET_PER_COUNTRY * recommendations.filter(col("rank_country") == 1).count()


def with_planned_budget(
    recommendations: DataFrame, total_budget: float | None = None
) -> DataFrame:
    """Add ``planned_budget``: each recommendation's share of ``total_budget`` (default: the portfolio budget)."""
    if total_budget is None:
        total_budget = portfolio_budget(recommendations)
    return recommendations.withColumn(
        "planned_budget", to_hundreds(total_budget * col("budget_weight"))
    )


def budget_plan(
    recommendations: DataFrame,
    total_budget: float | None = None,
    ceiling: float | None = None,
) -> DataFrame:
    """Rank recommendations by priority and flag those whose running total is within ``ceiling``.

    ``ceiling`` defaults to the total budget.
    """
    if total_budget is None:
        total_budget = portfolio_budget(recommendations)
    planned_df = with_planned_budget(recommendations, total_budget).select(
        *KEY_COLUMNS, "marketing_priority", "forecasted_demand", "planned_budget"
    )
    cumulative_df = with_running_total(
        planned_df,
        priority_order(),
        "planned_budget",
        "running_budget",
        position="plan_position",
    )
    within_ceiling = col("running_budget") <= (
        total_budget if ceiling is None else ceiling
    )
    return cumulative_df.select(
        *KEY_COLUMNS,
        "plan_position",
        "marketing_priority",
        "planned_budget",
        "running_budget",
        coalesce(within_ceiling, lit(False)).alias("within_ceiling"),
    )


def filter_funded(
    recommendations: DataFrame, ceiling: float = TOTAL_BUDGET
) -> DataFrame:
    """Return the recommendations whose cumulative allocated budget, in priority order, is within ``ceiling``."""
    cumulative_df = with_running_total(
        recommendations, priority_order(), "allocated_budget", "_spent"
    )
    return cumulative_df.filter(col("_spent") <= ceiling).drop("_spent")


def diff_recommendations(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare two sets of planned recommendations, labeling each destination as entered, left, moved or kept."""
    metrics = {
        "rank": "rank_country",
        "priority": "marketing_priority",
        "budget": "planned_budget",
    }
    sides = {"previous": previous_df, "current": current_df}
    union_df = union_by_name(
        df.select(*KEY_COLUMNS, struct(*metrics.values()).alias(side))
        for side, df in sides.items()
    )
    movement = (
        when(isnull("previous"), "entered")
        .when(isnull("current"), "left")
        .when(col("previous.rank_country") != col("current.rank_country"), "moved")
        .otherwise("kept")
    )
    metric_cols = (
        col(side)[column].alias(f"{side}_{name}")
        for name, column in metrics.items()
        for side in sides
    )
    paired_df = union_df.groupBy(*KEY_COLUMNS).agg(
        *(F.max(side).alias(side) for side in sides)
    )
    return paired_df.select(*KEY_COLUMNS, movement.alias("movement"), *metric_cols)


def _format_reason() -> Column:
    metrics = (
        format_fixed(col(name), decimals, _REASON_TOLERANCE)
        for name, decimals in REASON_DECIMALS.items()
    )
    return format_string(
        REASON_TEMPLATE, *(coalesce(metric, lit("nan")) for metric in metrics)
    )
