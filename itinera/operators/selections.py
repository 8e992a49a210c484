"""Evaluate dashboard filter selections. Each selection is a table row, so one job can evaluate any number of them.

The weather and category filters depend on only a few boolean flags per destination, encoded as bitmasks: ``traits``
holds a destination's flags, while ``bands`` and ``needs`` hold a selection's accepted weather bands and required flags.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    size,
    try_divide,
    when,
)

from itinera.functions.numeric import sum_columns, map_category_to_value
from itinera.operators.cleaning import KEY_COLUMNS
from itinera.operators.dashboard import (
    TILE_COLUMNS,
    TOP_DESTINATIONS,
    growth_status,
    recommendation_cards,
    weather_tag,
)
from itinera.operators.gold import MAX_WEATHER_PENALTY, priority_order
from itinera.operators.recommend import TOTAL_BUDGET
from itinera.scale.frames import literal_frame, alias_columns
from itinera.scale.joins import many_to_many_join
from itinera.scale.ordering import top_per_group
from itinera.scale.quantiles import exact_medians
from itinera.sources.tables import get_table_schema

# Weather penalty range of each band: lower bound inclusive, upper bound exclusive.
WEATHER_BANDS = {
    "Favorable": (0.0, 0.24),
    "Moderate": (0.24, 0.65),
    "Risky": (0.65, 1.0),
}
CATEGORIES = ("Premium", "High ROI", "Weather safe")
PREMIUM_QUALITY_THRESHOLD = 0.75

_FILTER_BITS = {
    name: 1 << bit for bit, name in enumerate((*WEATHER_BANDS, *CATEGORIES))
}
_DESTINATION_COLUMNS = (
    *KEY_COLUMNS,
    "marketing_priority",
    "forecasted_demand",
    "quality_score",
    "weather_penalty",
    "campaign_efficiency",
)
_FUNDED_COLUMNS = (*KEY_COLUMNS, "marketing_priority", "planned_budget")


def create_selection(
    spark: SparkSession,
    countries: Sequence[str],
    weather_bands: Sequence[str] = ("Favorable", "Moderate"),
    category: str = "All",
    period: tuple[date | None, date | None] = (None, None),
    max_budget: float = TOTAL_BUDGET,
) -> DataFrame:
    """Create a single-row selections table for an ad hoc query. The defaults match the dashboard's."""
    row = (
        1,
        list(countries),
        list(weather_bands),
        category,
        *period,
        float(max_budget),
    )
    return literal_frame(spark, [row], get_table_schema("dashboard_selections"))


class Selections:
    """Applies a table of dashboard selections to a gold table."""

    def __init__(self, selections: DataFrame, gold: DataFrame):
        self._selections = selections
        self._gold = gold
        # The 'High ROI' threshold is the median across all destinations, regardless of a selection's other filters.
        self._traits = _traits(
            exact_medians(gold, ["campaign_efficiency"])["campaign_efficiency"]
        )

    def destinations(self, columns: Sequence[str] = _DESTINATION_COLUMNS) -> DataFrame:
        """Return the destinations that match each selection's country, weather and category filters."""
        return self._passing(self._gold.select(*columns, self._traits)).select(
            "selection_id", *columns
        )

    def recommendations(
        self, planned_df: DataFrame, columns: Sequence[str] = _FUNDED_COLUMNS
    ) -> DataFrame:
        """Return the planned recommendations that match each selection, taken in priority order up to its budget."""
        required_columns = dict.fromkeys(
            (*_FUNDED_COLUMNS, "forecasted_demand", *columns)
        )
        candidates_df = planned_df.dropna(subset="planned_budget").select(
            *required_columns, self._traits
        )
        running_window = (
            Window.partitionBy("selection_id")
            .orderBy(*priority_order())
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            self._passing(candidates_df)
            .withColumn("running_budget", F.sum("planned_budget").over(running_window))
            .filter(col("running_budget") <= col("max_budget"))
            .select("selection_id", *columns, "running_budget")
        )

    def cards(self, planned_df: DataFrame) -> DataFrame:
        """Return the cards for each selection's top funded recommendations, overall and per country."""
        funded_df = self.recommendations(
            planned_df,
            (
                *_FUNDED_COLUMNS,
                "forecasted_demand",
                "weather_penalty",
                "sentiment_score",
            ),
        )
        return recommendation_cards(funded_df, within=["selection_id"])

    def downloads(self, planned_df: DataFrame) -> dict[str, DataFrame]:
        """Return each selection's destinations and funded recommendations with all columns, for export."""
        return {
            "gold_data": self.destinations(self._gold.columns),
            "recommendations": self.recommendations(
                planned_df, planned_df.columns
            ).drop("running_budget"),
        }

    def countries(self) -> DataFrame:
        """Aggregate each selection's destinations by country for the demand map."""
        growth = col("growth_sum") / col("rows")
        return self._country_totals().select(
            "selection_id",
            "country",
            coalesce("demand_sum", lit(0.0)).alias("forecasted_demand"),
            growth.alias("demand_growth"),
            try_divide("priority_sum", "priority_count").alias("recommendation_score"),
            col("named_rows").alias("destination_count"),
            growth_status(growth).alias("growth_status"),
        )

    def top_destinations(self, limit: int = TOP_DESTINATIONS) -> DataFrame:
        """Return the top ``limit`` destinations by priority for each selection.

        Destinations with the same country and ``traits`` match the same selections, so each such group is pruned to its
        top ``limit`` rows before the join.
        """
        scored_df = self._gold.dropna(subset="marketing_priority").select(
            *TILE_COLUMNS, self._traits
        )
        candidates_df = top_per_group(
            scored_df, ["country", "traits"], priority_order(), limit, "_place"
        )
        ranked_df = top_per_group(
            self._passing(candidates_df),
            ["selection_id"],
            priority_order(),
            limit,
            "overall_rank",
        )
        tag = weather_tag(col("weather_penalty")).alias("weather_tag")
        return ranked_df.select("selection_id", "overall_rank", *TILE_COLUMNS, tag)

    def overview(self, planned_df: DataFrame) -> DataFrame:
        """Return summary metrics for every selection, including those with no matching rows."""
        destination_stats_df = (
            self._country_totals()
            .groupBy("selection_id")
            .agg(
                F.sum("rows").alias("destination_count"),
                count("*").alias("country_count"),
                F.sum("demand_sum").alias("forecasted_demand"),
                try_divide(F.sum("priority_sum"), F.sum("priority_count")).alias(
                    "average_score"
                ),
            )
        )
        budget_stats_df = (
            self.recommendations(planned_df)
            .groupBy("selection_id")
            .agg(
                count("*").alias("recommendation_count"),
                F.sum("planned_budget").alias("marketing_budget"),
            )
        )
        ids_df = self._selections.select("selection_id")
        metrics_df = ids_df.join(destination_stats_df, "selection_id", "left").join(
            budget_stats_df, "selection_id", "left"
        )
        return metrics_df.fillna(
            0, [name for name in metrics_df.columns if name != "average_score"]
        )

    def _country_totals(self) -> DataFrame:
        """Compute totals per selection and country, pre-aggregating by country and ``traits`` before the join."""
        aggs = {
            "rows": count("*"),
            "named_rows": count("destination"),
            "demand_sum": F.sum("forecasted_demand"),
            "growth_sum": F.sum("demand_growth"),
            "priority_sum": F.sum("marketing_priority"),
            "priority_count": count("marketing_priority"),
        }
        partials_df = self._gold.groupBy("country", self._traits).agg(
            *alias_columns(aggs)
        )
        return (
            self._passing(partials_df)
            .groupBy("selection_id", "country")
            .agg(*(F.sum(name).alias(name) for name in aggs))
        )

    def _passing(self, df: DataFrame) -> DataFrame:
        """Join each row to every selection whose filters it matches. Requires ``country`` and ``traits`` columns."""
        no_weather_filter = size("weather_bands") == 0
        band_mask = _build_bitmask(
            {
                band: no_weather_filter | array_contains("weather_bands", band)
                for band in WEATHER_BANDS
            }
        )
        required_mask = coalesce(
            map_category_to_value(
                col("category"), {name: _FILTER_BITS[name] for name in CATEGORIES}
            ),
            lit(0),
        )
        filters_df = _explode_countries(
            self._selections,
            band_mask.alias("bands"),
            required_mask.alias("needs"),
            "max_budget",
        )
        return many_to_many_join(df, filters_df, ["country"]).filter(
            "(traits & bands) != 0 AND (traits & needs) = needs"
        )


def filter_forecasts(selections: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Filter forecasts by each selection's countries and period. The period is ignored if either bound is null."""
    filters_df = _explode_countries(selections, "period_start", "period_end")
    open_ended = isnull("period_start") | isnull("period_end")
    in_period = open_ended | col("period").between(
        col("period_start"), col("period_end")
    )
    return (
        many_to_many_join(forecasts, filters_df, ["country"])
        .filter(in_period)
        .select("selection_id", *forecasts.columns)
    )


def _explode_countries(selections: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode to one row per selection and distinct country, so the country filter becomes an equi-join."""
    return selections.select(
        "selection_id",
        explode(array_distinct("countries")).alias("country"),
        *extra_cols,
    )


def _traits(median_efficiency: float | None) -> Column:
    penalty = col("weather_penalty")
    conditions = {
        band: (penalty >= low) & (penalty < high)
        for band, (low, high) in WEATHER_BANDS.items()
    } | {
        "Premium": F.round("quality_score", 9) >= PREMIUM_QUALITY_THRESHOLD,
        "High ROI": col("campaign_efficiency") >= lit(median_efficiency),
        "Weather safe": penalty < MAX_WEATHER_PENALTY,
    }
    return _build_bitmask(conditions).alias("traits")


def _build_bitmask(conditions: dict[str, Column]) -> Column:
    return sum_columns(
        when(condition, _FILTER_BITS[name]).otherwise(0)
        for name, condition in conditions.items()
    )
