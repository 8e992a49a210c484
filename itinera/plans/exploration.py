"""Exploratory data analysis queries for the raw destination master and the gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itinera.operators import statistics
from itinera.operators.cleaning import MEASURE_COLUMNS, KEY_COLUMNS, converted
from itinera.plans.scoring import gold_table
from itinera.sources.tables import ROW_SEQ, read_dataset

SCORING_VARIABLES = (
    "forecasted_demand",
    "quality_score",
    "sentiment_score",
    "weather_penalty",
    "campaign_efficiency",
    "marketing_priority",
)
SCATTER_MEASURES = ("quality_score", "forecasted_demand", "marketing_priority")


def destination_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the four raw destination measures."""
    return statistics.describe(
        _read_destination_measures(spark, source_dir), MEASURE_COLUMNS
    )


def destination_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise correlations between the four raw destination measures."""
    return statistics.correlations(
        _read_destination_measures(spark, source_dir), MEASURE_COLUMNS
    )


def destination_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each of the four raw destination measures."""
    return statistics.histograms(
        _read_destination_measures(spark, source_dir), MEASURE_COLUMNS
    )


def destination_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each of the four raw destination measures."""
    return statistics.box_stats(
        _read_destination_measures(spark, source_dir), MEASURE_COLUMNS
    )


def destination_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a 200-point kernel density estimate for each of the four raw destination measures."""
    return statistics.kernel_densities(
        _read_destination_measures(spark, source_dir), MEASURE_COLUMNS
    )


def destination_pair_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a deterministic sample of 1000 raw destination rows with all four measures non-null, for a pair plot."""
    complete_df = (
        _read_destination_measures(spark, source_dir)
        .select(ROW_SEQ, *MEASURE_COLUMNS)
        .dropna()
    )
    return statistics.deterministic_sample(complete_df, [ROW_SEQ])


def gold_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for every numeric gold column, to sanity-check the scoring."""
    gold = gold_table(spark, source_dir)
    return statistics.describe(gold, statistics.numeric_columns(gold))


def score_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise correlations between the scoring variables, to detect weights that double-count a signal."""
    return statistics.correlations(gold_table(spark, source_dir), SCORING_VARIABLES)


def score_scatter_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a deterministic sample of 1000 scored destinations, for plotting quality against expected demand."""
    scored_df = (
        gold_table(spark, source_dir)
        .select(*KEY_COLUMNS, *SCATTER_MEASURES)
        .dropna(subset=SCATTER_MEASURES)
    )
    return statistics.deterministic_sample(scored_df, KEY_COLUMNS)


def _read_destination_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw destination master, including duplicates, and cast its measures to numeric types."""
    return converted(read_dataset(spark, source_dir, "destinations"), "destinations")
