"""Plans for signals, scores, recommendations and budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itinera.operators import cleaning, gold, publish, recommend, signals
from itinera.plans.processing import clean_market
from itinera.sources.layers import Layers
from itinera.sources.tables import read_dataset, read_datasets, read_destination_names


def review_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the review count, mean score and mean sentiment for each reviewed destination."""
    return _load_feed_aggregates(spark, source_dir, "reviews")


def external_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean fare level, mean weather penalty and bad-weather share for each observed destination."""
    return _load_feed_aggregates(spark, source_dir, "external")


def campaign_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate spend, mean conversion, return, efficiency and contradictory campaigns per promoted destination."""
    return _load_feed_aggregates(spark, source_dir, "campaigns")


def market_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each country's latest demand, previous value, mean of the three preceding rows, and growth."""
    return signals.market_trend(clean_market(spark, source_dir))


def gold_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every destination in the master list with its signals, filling missing signals with defaults."""
    return gold.signals_from_raw(
        read_datasets(spark, source_dir), read_destination_names(spark, source_dir)
    )


def gold_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every destination with its signals, scores, expected demand and marketing priority."""
    return gold.score(gold_signals(spark, source_dir))


def gold_layer(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the gold table from the processed layer, and return a one-row summary of the output.

    The sources are read only if the output directory has no processed layer yet.
    """
    layers = Layers(spark, output_dir)
    clean_tables = publish.read_clean_tables(layers)
    if clean_tables is None:
        raw_tables = read_datasets(spark, source_dir)
        destination_names = read_destination_names(spark, source_dir)
        clean_tables = publish.write_clean_tables(
            layers, cleaning.clean_datasets(raw_tables, destination_names)
        )
    return gold.summarize_gold(
        publish.store_gold(layers, gold.signals_from_clean(clean_tables))
    )


def recommendations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_per_country: int = recommend.MAX_PER_COUNTRY,
    total_budget: float = recommend.TOTAL_BUDGET,
) -> DataFrame:
    """Write and return the top weather-safe destinations per country, each with its budget and a reason."""
    layers = Layers(spark, output_dir)
    return publish.store_recommendations(
        layers, gold_table(spark, source_dir), max_per_country, total_budget
    )


def budget_plan(
    spark: SparkSession,
    source_dir: str,
    total_budget: float | None = None,
    ceiling: float | None = None,
) -> DataFrame:
    """Return all recommendations in funding order. The default budget scales with the number of countries."""
    return recommend.budget_plan(
        recommend.recommend(gold_table(spark, source_dir)), total_budget, ceiling
    )


def _load_feed_aggregates(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return signals.feed_aggregates(
        feed,
        read_dataset(spark, source_dir, feed),
        read_destination_names(spark, source_dir),
    )
