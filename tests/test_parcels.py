"""Tests that shuffling large feeds as packed batches (parcels) gives the same results as shuffling individual rows."""

from __future__ import annotations

import re

from pyspark.sql.functions import count, count_if, isnan, spark_partition_id

from itinera.operators import cleaning
from itinera.scale import parcels
from itinera.scale.joins import packed_lookup_join
from tests.comparing import assert_rows, assert_tables_equal, physical_plan


def get_shuffled_columns(df) -> set[str]:
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", physical_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_packed_join_matches_regular_left_join(strained):
    key_expr = (
        "CASE WHEN id < 300 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 90) END AS key"
    )
    df = strained.range(0, 600, 1, 2).selectExpr(
        key_expr, "if(id % 5 = 0, double('nan'), nullif(id % 4, 0)) AS score"
    )
    lookup_df = strained.range(0, 60, 1, 1).selectExpr(
        "if(id = 0, 'hot', string(nullif(id, 1))) AS key", "id AS name"
    )
    assert_tables_equal(
        packed_lookup_join(df, lookup_df, ["key"]).fillna(-1),
        df.join(lookup_df, "key", "left").fillna(-1),
    )
    unmatched_df = parcels.left_join(df, lookup_df.filter("name < 0"), ["key"], 3)
    assert_rows(
        unmatched_df.agg(count("*"), count("name"), count_if(isnan("score"))),
        (600, 0, 120),
    )


def test_resolve_keys_shuffles_only_packed_batches(strained):
    feed_df = strained.range(0, 500, 1, 2).selectExpr(
        "'Ost' AS country", "'city_' || id % 50 AS destination", "id AS roi"
    )
    names_df = strained.range(1).selectExpr(
        "'Ost' AS country", "'City_7' AS code", "'Seeburg' AS name"
    )
    resolved_df = cleaning.resolve_keys(feed_df, names_df)
    assert get_shuffled_columns(resolved_df) == {"_task", "parcel", "side"}
    assert_rows(
        resolved_df.filter("mapped").groupBy("destination").count(), ("Seeburg", 10)
    )


def test_country_stays_in_one_partition_unless_skewed_on_either_join_side(strained):
    df = strained.range(0, 600, 1, 2).selectExpr(
        "if(id < 300, 'hot', string(id % 30)) AS country", "string(id) code"
    )
    lookup_df = strained.range(0, 300, 1, 1).selectExpr(
        "'7' AS country", "string(id + 300) AS code", "id AS name"
    )
    joined_df = packed_lookup_join(df, lookup_df, ["country", "code"])
    assert_tables_equal(joined_df, df.join(lookup_df, ["country", "code"], "left"))
    country_partitions_df = joined_df.select("country", spark_partition_id()).distinct()
    assert_rows(
        country_partitions_df.groupBy("country")
        .count()
        .filter("count > 1")
        .select("country"),
        ("hot",),
        ("7",),
    )
