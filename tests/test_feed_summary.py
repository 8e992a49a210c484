"""Tests that releases built from the same feeds can reuse one precomputed feed summary."""

from __future__ import annotations

from itinera.operators import publish
from itinera.plans import releases
from itinera.sources.layers import GOLD, REPORTS, Layers
from tests.comparing import assert_tables_equal

TABLES = (
    (GOLD, publish.GOLD_TABLE),
    (REPORTS, publish.QUALITY_SUMMARY),
    (REPORTS, publish.DATASET_OVERVIEW),
)


def test_release_from_summary_matches_release_from_feeds(spark, awkward_dir, tmp_path):
    layers, (clean_tables, audit) = Layers(
        spark, str(tmp_path)
    ), releases.clean_and_audit(spark, awkward_dir)
    releases.release(layers, clean_tables, audit)
    first_release = publish.current_release(layers)
    non_feed_tables = {name: clean_tables[name] for name in ("destinations", "market")}
    releases.release(
        layers, non_feed_tables, audit, feeds=releases.FeedSummary.of(clean_tables)
    )
    second_release = publish.current_release(layers)
    assert first_release.root != second_release.root
    for table in TABLES:
        assert_tables_equal(
            spark.read.parquet(second_release.path(*table)),
            spark.read.parquet(first_release.path(*table)),
        )
