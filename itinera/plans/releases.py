"""Publish releases without interrupting a running dashboard."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from itinera.operators import publish, recommend
from itinera.operators.cleaning import FEED_VALUE_CLEANERS, clean_datasets
from itinera.operators.gold import signals_from_clean
from itinera.operators.profiling import Tables
from itinera.operators.signals import aggregate_clean_feeds
from itinera.scale.frames import union_by_name
from itinera.serving import StoredRunReader
from itinera.session import run_concurrently
from itinera.sources.audit import AuditedSources
from itinera.sources.layers import REPORTS, Layers
from itinera.sources.storage import stage


@dataclass(frozen=True)
class FeedSummary:
    """Staged aggregates and quality reports for the three feeds, reusable across releases built from the same feeds."""

    tallies: DataFrame
    reports: Tables

    @classmethod
    def of(cls, clean_tables: Tables) -> FeedSummary:
        """Aggregate and profile the feeds in ``clean_tables`` and stage the results."""
        feeds = {feed: clean_tables[feed] for feed in FEED_VALUE_CLEANERS}
        aggregates_df = aggregate_clean_feeds(feeds)
        tables = {"tallies": aggregates_df, **publish.build_quality_reports(feeds)}
        staged = run_concurrently(
            aggregates_df.sparkSession,
            {name: partial(stage, df) for name, df in tables.items()},
        )
        return cls(staged.pop("tallies"), staged)


def publish_release(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_per_country: int = recommend.MAX_PER_COUNTRY,
) -> DataFrame:
    """Publish new scores, recommendations and quality reports, and return the added, removed or moved recommendations.

    Readers of the output directory are not interrupted. They see the release on their next page load after it completes.
    """
    layers, (clean_tables, audit_df) = Layers(spark, output_dir), clean_and_audit(
        spark, source_dir
    )
    with StoredRunReader(spark, layers.root) as reader:
        return release_and_diff(reader, layers, clean_tables, audit_df, max_per_country)


def clean_and_audit(spark: SparkSession, source_dir: str) -> tuple[Tables, DataFrame]:
    """Return the five cleaned datasets and their source load audit, scanning each source once."""
    sources = AuditedSources(spark, source_dir)
    clean_tables = clean_datasets(sources.datasets, sources.names)
    return (
        run_concurrently(
            spark, {name: partial(stage, df) for name, df in clean_tables.items()}
        ),
        sources.report(),
    )


def release(
    layers: Layers,
    clean_tables: Tables,
    audit_df: DataFrame,
    max_per_country: int = recommend.MAX_PER_COUNTRY,
    feeds: FeedSummary | None = None,
) -> None:
    """Publish the next release from the cleaned datasets. Pass a ``feeds`` summary to skip reading the feed tables."""
    if feeds is None:
        signals_df = signals_from_clean(clean_tables)
        reports = publish.build_quality_reports(clean_tables)
    else:
        non_feed_reports = publish.build_quality_reports(
            {
                name: df
                for name, df in clean_tables.items()
                if name not in FEED_VALUE_CLEANERS
            }
        )
        reports = {
            name: union_by_name([df, feeds.reports[name]])
            for name, df in non_feed_reports.items()
        }
        signals_df = signals_from_clean(clean_tables, feeds.tallies)
    publish.ReleasePublisher(layers).publish(
        signals_df, reports | {publish.SOURCE_AUDIT: audit_df}, max_per_country
    )


def release_and_diff(
    reader: StoredRunReader,
    layers: Layers,
    clean_tables: Tables,
    audit_df: DataFrame,
    max_per_country: int = recommend.MAX_PER_COUNTRY,
    feeds: FeedSummary | None = None,
) -> DataFrame:
    """Run ``release``, then write and return the diff of the recommendations served by ``reader`` before and after."""
    previous_df = (
        stage(reader.release().planned()) if publish.is_servable(layers) else None
    )
    release(layers, clean_tables, audit_df, max_per_country, feeds)
    current_df = reader.release().planned()
    changes_df = recommend.diff_recommendations(
        current_df.limit(0) if previous_df is None else previous_df, current_df
    )
    return layers.write(REPORTS, "recommendation_changes", changes_df)
