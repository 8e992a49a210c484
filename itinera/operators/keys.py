"""Join key audits across sources: spelling variants, lineage and coverage of the master list.

Exact audits group by raw spelling first, so text normalization runs once per distinct value rather than once per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    xxhash64,
)

from itinera.functions.text import (
    audit_country,
    audit_destination,
    audit_label,
    country_key,
    normalize_country_key,
)
from itinera.operators.cleaning import KEY_COLUMNS, resolve_keys
from itinera.scale.frames import union_by_name, summary_rows
from itinera.scale.ordering import top_ranked

TOP_LABELS = 25
# Retaining the 2**14 smallest hashes gives distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def country_spellings(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each raw country label with its normalized form and row count across all datasets."""
    labels_df = union_by_name(
        df.select(col("country").alias("raw_country")) for df in raw_dfs.values()
    ).dropna()
    counts_df = labels_df.groupBy("raw_country").agg(count("*").alias("row_count"))
    return counts_df.select(
        "raw_country", country_key(col("raw_country")).alias("country"), "row_count"
    )


def top_country_labels(
    raw_dfs: Mapping[str, DataFrame], limit: int = TOP_LABELS
) -> DataFrame:
    """Return the most frequent raw country labels across all datasets, without normalizing them."""
    labels_df = union_by_name(
        df.select(audit_label(col("country")).alias("label")) for df in raw_dfs.values()
    )
    counts_df = labels_df.groupBy("label").agg(count("*").alias("row_count"))
    return top_ranked(counts_df, [desc("row_count"), "label"], limit, "label_rank")


def destination_lineage(
    raw_dfs: Mapping[str, DataFrame], names_df: DataFrame
) -> DataFrame:
    """Return each normalized country and destination code with its resolved name and row count across all datasets."""
    raw_key_counts_df = (
        union_by_name(df.select(*KEY_COLUMNS) for df in raw_dfs.values())
        .groupBy(*KEY_COLUMNS)
        .count()
    )
    return (
        resolve_keys(raw_key_counts_df, names_df, grouped=True)
        .groupBy("country", "destination_original", "destination", "mapped")
        .agg(F.sum("count").alias("row_count"))
    )


def key_coverage(master_df: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count the distinct audit keys in each raw feed and how many of them match the raw master list.

    A bitmask records which tables contain each key, so all feeds are evaluated at once without a join.
    """
    dfs = [master_df, *feeds.values()]
    tagged_df = union_by_name(
        df.select(*KEY_COLUMNS, lit(1 << bit).alias("seen_in"))
        for bit, df in enumerate(dfs)
    )
    bitmask_agg = bit_or("seen_in").alias("seen_in")
    keys_df = (
        _normalize_audit_keys(tagged_df.groupBy(*KEY_COLUMNS).agg(bitmask_agg))
        .groupBy(*KEY_COLUMNS)
        .agg(bitmask_agg)
    )
    in_master, *in_feeds = (
        bit_get("seen_in", lit(bit)) == 1 for bit in range(len(dfs))
    )
    coverage_rows = (
        {
            "dataset": feed,
            "source_keys": count_if(in_feed),
            "matched_destination_keys": count_if(in_feed & in_master),
        }
        for feed, in_feed in zip(feeds, in_feeds)
    )
    return _with_coverage_rate(summary_rows(keys_df, coverage_rows))


def estimated_key_coverage(
    master_df: DataFrame, feeds: Mapping[str, DataFrame], sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate ``key_coverage`` from a bottom-k (Theta) sketch of each feed, and add its exact ``row_count``.

    Each table is scanned once. A sketch retains the ``2 ** sketch_bits`` smallest hashes of a feed's keys, so tasks
    shuffle sketches rather than rows. The master list is split into blocks small enough to be sketched losslessly, so
    each feed's full sample is used no matter how much larger the master list is.
    """
    key_hash = xxhash64(
        normalize_country_key(col("country")), audit_destination(col("destination"))
    ).alias("key")
    sketch_agg = theta_sketch_agg("key", sketch_bits).alias("sketch")
    hashed_df = union_by_name(
        df.select(lit(feed).alias("dataset"), key_hash) for feed, df in feeds.items()
    )
    sketches_df = hashed_df.groupBy("dataset").agg(
        count("*").alias("row_count"), sketch_agg
    )
    feed_stats = {
        row.dataset: row
        for row in sketches_df.withColumn(
            "keys", theta_sketch_estimate("sketch")
        ).collect()
    }
    block_id = shiftright(monotonically_increasing_id(), sketch_bits).alias("block")
    block_sketches_df = (
        master_df.select(block_id, key_hash).groupBy("block").agg(sketch_agg)
    )

    def build_summary_row(feed: str) -> dict:
        _, row_count, feed_sketch, key_count = feed_stats.get(feed, (feed, 0, None, 0))
        matched_sketch = theta_union_agg(
            theta_intersection("sketch", lit(feed_sketch).cast("binary")),
            sketch_bits + 1,
        )
        metrics = {
            "row_count": row_count,
            "source_keys": key_count,
            "matched_destination_keys": least(
                theta_sketch_estimate(matched_sketch), lit(key_count)
            ),
        }
        return {"dataset": feed} | {
            name: lit(value).cast("bigint") for name, value in metrics.items()
        }

    return _with_coverage_rate(
        summary_rows(block_sketches_df, map(build_summary_row, feeds))
    )


def _normalize_audit_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "country": audit_country(col("country")),
            "destination": audit_destination(col("destination")),
        }
    )


def _with_coverage_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "coverage_rate", try_divide("matched_destination_keys", "source_keys")
    )
