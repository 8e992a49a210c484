"""Data quality profiles before and after cleaning, and the governance reports derived from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from itinera.operators import (
    cleaning,
    dictionary,
    governance,
    keys,
    profiling,
    publish,
    statistics,
)
from itinera.operators.recommend import recommend
from itinera.plans.processing import clean_destinations, clean_external
from itinera.plans.scoring import gold_table
from itinera.session import run_concurrently
from itinera.sources.layers import REPORTS, Layers
from itinera.sources.storage import stage
from itinera.sources.tables import read_dataset, read_datasets, read_destination_names


def raw_source_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all raw data audit reports, and return each source's size, duplicate row count and missing value count."""
    raw_datasets = read_datasets(spark, source_dir)
    measures_df = cleaning.converted(raw_datasets["destinations"], "destinations")
    value_counts = stage(profiling.value_counts(raw_datasets.items()))
    reports = {
        "raw_source_audit": profiling.overview(raw_datasets),
        "raw_quality_profile": profiling.column_profile(
            raw_datasets.items(), value_counts
        ),
        "destination_describe": statistics.describe(
            measures_df, cleaning.MEASURE_COLUMNS
        ),
        "destination_correlations": statistics.correlations(
            measures_df, cleaning.MEASURE_COLUMNS
        ),
        "categorical_audit": profiling.text_examples(raw_datasets, value_counts),
        "top_country_labels": keys.top_country_labels(raw_datasets),
        "key_coverage": keys.key_coverage(
            raw_datasets["destinations"], _select_feeds(raw_datasets)
        ),
    }
    return Layers(spark, output_dir).write_all(REPORTS, reports)["raw_source_audit"]


def raw_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return missing and distinct value counts for each raw column, to document quality issues in the sources."""
    return profiling.column_profile(read_datasets(spark, source_dir).items())


def categorical_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw string column's distinct count and first eight distinct values, to reveal spelling variants."""
    return profiling.text_examples(read_datasets(spark, source_dir))


def top_country_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 25 most frequent country labels across all sources, without normalization."""
    return keys.top_country_labels(read_datasets(spark, source_dir))


def key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count how many of each raw feed's destination keys have a match in the destination master."""
    raw_datasets = read_datasets(
        spark, source_dir, ["destinations", *cleaning.FEED_VALUE_CLEANERS]
    )
    return keys.key_coverage(raw_datasets["destinations"], _select_feeds(raw_datasets))


def approx_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate ``key_coverage`` to within 5% from a sample of each feed's keys, without shuffling string columns."""
    raw_datasets = read_datasets(
        spark, source_dir, ["destinations", *cleaning.FEED_VALUE_CLEANERS]
    )
    return keys.estimated_key_coverage(
        raw_datasets["destinations"], _select_feeds(raw_datasets)
    )


def quality_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export as CSV and return the data type, missing count and distinct count of each clean column."""
    profile = profiling.column_profile(_load_clean_column_groups(spark, source_dir))
    return Layers(spark, output_dir).export(
        "quality_summary", profile.orderBy("dataset", "column_name")
    )


def approx_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the missing count and approximate distinct count (within 5%) of each clean column."""
    return profiling.estimated_profile(_load_clean_column_groups(spark, source_dir))


def approx_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact min and max and approximate quartiles of each clean numeric column in a single pass."""
    raw_datasets = read_datasets(
        spark, source_dir, ["destinations", "market", "reviews", "campaigns"]
    )
    # Only the destination master needs key resolution, because its keys determine which rows survive deduplication.
    return statistics.estimated_quartiles(
        {
            "destinations": cleaning.clean_destinations(
                raw_datasets["destinations"], read_destination_names(spark, source_dir)
            ),
            "market": cleaning.clean_market(raw_datasets["market"]),
            "reviews": cleaning.review_values(raw_datasets["reviews"]),
            "campaigns": cleaning.campaign_values(raw_datasets["campaigns"]),
        }
    )


def campaign_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the campaigns that need review because their status contradicts their ROI or they have no valid budget."""
    return cleaning.campaign_anomalies(
        read_dataset(spark, source_dir, "campaigns"),
        read_destination_names(spark, source_dir),
    )


def rule_violations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of clean rows that violate a quality rule, and return counts per rule. No rows are dropped."""
    destination_names = read_destination_names(spark, source_dir)
    checked_datasets = {
        "destinations": stage(
            governance.check_destinations(
                clean_destinations(spark, source_dir), destination_names
            )
        ),
        "external": governance.check_external(clean_external(spark, source_dir)),
    }
    reports = {
        "rule_offenders": governance.get_violating_rows(checked_datasets),
        "rule_violations": governance.violation_counts(checked_datasets),
    }
    return Layers(spark, output_dir).write_all(REPORTS, reports)["rule_violations"]


def dataset_controls(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each clean dataset's completeness and duplicate rate, with a Pass or Review status.

    If ``output_dir`` contains a batch run, its stored report is used and no sources are read.
    """
    overview = _read_report(
        spark, output_dir, publish.DATASET_OVERVIEW, publish.OVERVIEW_COLUMNS
    )
    if overview is None:
        raw_datasets = read_datasets(spark, source_dir)
        destination_names = read_destination_names(spark, source_dir)
        staging_tasks = {
            dataset: partial(stage, df)
            for dataset, df in cleaning.clean_datasets(
                raw_datasets, destination_names
            ).items()
        }
        overview = profiling.overview(run_concurrently(spark, staging_tasks))
    return governance.dataset_controls(overview)


def governance_scorecard(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the seven top-level quality scores: three measured on the clean data and four declared by its owners.

    If ``output_dir`` contains a batch run, its stored report is used and no sources are read.
    """
    profile = _read_report(
        spark, output_dir, publish.QUALITY_SUMMARY, publish.RATE_COLUMNS
    )
    return governance.build_scorecard(
        profiling.completeness(_load_clean_column_groups(spark, source_dir))
        if profile is None
        else profile
    )


def data_dictionary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export as CSV and return the definitions and validation results of the sixteen key variables."""
    gold = gold_table(spark, source_dir)
    entries = dictionary.data_dictionary(gold, recommend(gold))
    return Layers(spark, output_dir).export(
        "data_dictionary", entries.orderBy("variable")
    )


def _read_report(
    spark: SparkSession, output_dir: str | None, name: str, columns: Sequence[str]
) -> DataFrame | None:
    layers = Layers(spark, output_dir)
    return layers.read(REPORTS, name, columns) if layers.has(REPORTS, name) else None


def _load_clean_column_groups(spark: SparkSession, source_dir: str) -> profiling.Parts:
    return cleaning.clean_column_groups(
        read_datasets(spark, source_dir), read_destination_names(spark, source_dir)
    )


def _select_feeds(raw_datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {feed: raw_datasets[feed] for feed in cleaning.FEED_VALUE_CLEANERS}
