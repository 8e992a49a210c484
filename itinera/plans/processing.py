"""Plans that clean the source datasets and write them to the processed layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from itinera.operators import cleaning, governance, keys, profiling
from itinera.operators.publish import SOURCE_AUDIT, write_clean_tables
from itinera.sources.audit import AuditedSources
from itinera.sources.layers import REPORTS, Layers
from itinera.sources.tables import read_dataset, read_datasets, read_destination_names

log = logging.getLogger(__name__)


def country_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw country label in the five datasets with its normalized key and row count."""
    return keys.country_spellings(read_datasets(spark, source_dir))


def destination_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each destination code in the sources with its canonical name, showing which codes are unmapped."""
    raw_datasets = read_datasets(
        spark, source_dir, ["destinations", *cleaning.FEED_VALUE_CLEANERS]
    )
    return keys.destination_lineage(
        raw_datasets, read_destination_names(spark, source_dir)
    )


def coercion_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the blank, converted and rejected values in each string column that cleaning casts to a number or date."""
    return governance.conversion_counts(
        read_datasets(spark, source_dir, cleaning.CONVERSIONS)
    )


def clean_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the destination master with canonical keys and numeric measures, deduplicated by keeping the first row."""
    return cleaning.clean_destinations(
        read_dataset(spark, source_dir, "destinations"),
        read_destination_names(spark, source_dir),
    )


def clean_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly demand rows that have a valid country, month and demand index."""
    return cleaning.clean_market(read_dataset(spark, source_dir, "market"))


def clean_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all reviews with canonical keys and normalized sentiment labels."""
    return _load_clean_feed(spark, source_dir, "reviews")


def clean_external(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all fare and weather observations with canonical keys and normalized level labels."""
    return _load_clean_feed(spark, source_dir, "external")


def clean_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all campaigns with canonical keys, a numeric budget and a flag for a status that contradicts the ROI."""
    return _load_clean_feed(spark, source_dir, "campaigns")


def processed_layer(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw data quality reports and the five clean datasets, and return a before-and-after comparison."""
    layers = Layers(spark, output_dir)
    raw_datasets = read_datasets(spark, source_dir)
    sources = AuditedSources(spark, source_dir)
    reports = {
        "raw_quality_profile": profiling.column_profile(raw_datasets.items()),
        "coercion_rejects": governance.conversion_counts(raw_datasets),
    }
    budget_counts = (
        layers.write_all(REPORTS, reports)["coercion_rejects"]
        .filter("column_name = 'campaign_budget'")
        .first()
    )
    if budget_counts.rejected_count:
        log.warning(
            "%d campaign budgets were not numeric", budget_counts.rejected_count
        )
    clean_datasets = write_clean_tables(
        layers, cleaning.clean_datasets(sources.datasets, sources.names)
    )
    layers.write(REPORTS, SOURCE_AUDIT, sources.report())
    return layers.write(
        REPORTS,
        "cleaning_changes",
        profiling.before_and_after(raw_datasets, clean_datasets),
    )


def _load_clean_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return cleaning.clean_feed(
        feed,
        read_dataset(spark, source_dir, feed),
        read_destination_names(spark, source_dir),
    )
