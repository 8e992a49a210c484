"""Plans that run a streaming job over all available input and return its stored result.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and processes only new data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from itinera.operators.cleaning import FEED_VALUE_CLEANERS
from itinera.plans.processing import clean_destinations, clean_market
from itinera.session import run_concurrently
from itinera.sources.layers import Layers
from itinera.sources.tables import DATASETS, read_destination_names
from itinera.streaming import jobs
from itinera.streaming.inputs import replay_table


def stream_landing_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landing files and return received, loaded and rejected file counts and row counts per feed and UTC day."""
    layers = Layers(spark, output_dir)
    return jobs.DeliveryLog(layers).catch_up(
        replay_table(layers, source_dir, "landing_files")
    )


def stream_destination_master(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the cleaned destination master list, handling out-of-order rows."""
    layers = Layers(spark, output_dir)
    job = jobs.DestinationMaster(layers, read_destination_names(spark, source_dir))
    return job.catch_up(replay_table(layers, source_dir, "destinations"))


def stream_review_aggregates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the review count, mean score and mean sentiment per destination."""
    layers = Layers(spark, output_dir)
    job = jobs.ReviewAggregates(layers, read_destination_names(spark, source_dir))
    return job.catch_up(replay_table(layers, source_dir, "reviews"))


def stream_market_trend(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each country's latest demand and growth, handling late, duplicate and restated months."""
    layers = Layers(spark, output_dir)
    return jobs.MarketTrend(layers).catch_up(
        replay_table(layers, source_dir, "market_signals")
    )


def stream_campaign_alerts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming campaign with a contradictory status or no valid budget."""
    layers = Layers(spark, output_dir)
    job = jobs.CampaignAlerts(layers, read_destination_names(spark, source_dir))
    return job.catch_up(replay_table(layers, source_dir, "campaigns"))


def stream_gold_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the gold table and recommendations after each micro-batch of the three feeds, and return the gold table."""
    layers = Layers(spark, output_dir)
    destinations_df = clean_destinations(spark, source_dir)
    market_df = clean_market(spark, source_dir)
    job = jobs.GoldRefresh(
        layers, destinations_df, market_df, read_destination_names(spark, source_dir)
    )
    replay_tasks = {
        feed: partial(replay_table, layers, source_dir, DATASETS[feed])
        for feed in FEED_VALUE_CLEANERS
    }
    return job.catch_up(job.combine(run_concurrently(spark, replay_tasks)))
