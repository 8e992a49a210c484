"""Skew-resistant operations match their naive equivalents and distribute rows across partitions."""

from __future__ import annotations

import math
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    desc_nulls_last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from itinera.scale.frames import literal_frame
from itinera.scale.joins import KeySkewStats, lookup_join, many_to_many_join
from itinera.scale.ordering import top_per_group, with_position, with_running_total
from itinera.scale.quantiles import exact_quantiles, fill_with_medians
from itinera.scale.windows import with_sliding_window
from tests.comparing import assert_tables_equal, physical_plan


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids_df = df.select(spark_partition_id().alias("task"))
    sizes = [size for _, size in partition_ids_df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(strained):
    """Return a DataFrame in which 90% of the rows are exact duplicates and some keys are null."""
    key = when(col("id") % 10 > 0, 0).when(col("id") % 100 > 0, col("id") % 170)
    return strained.range(0, 3000, numPartitions=30).select(key.alias("key"))


def test_lookup_join_distributes_duplicate_rows_across_partitions(strained, skewed):
    lookup_df = strained.range(100).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    assert_tables_equal(joined_df, skewed.join(lookup_df, "key", "left"))
    assert (
        max_partition_fraction(joined_df)
        < 0.6
        < max_partition_fraction(skewed.join(lookup_df, "key", "left"))
    )


def test_recomputed_rows_keep_their_partition_despite_float_rounding(strained, skewed):
    def get_partition_assignments(amount: float):
        joined_df = lookup_join(
            skewed.withColumn("amount", lit(amount)),
            strained.range(9).toDF("key"),
            ["key"],
        )
        return joined_df.select("key", spark_partition_id().alias("task"))

    assert_tables_equal(
        get_partition_assignments((0.1 + 0.2) + 0.3),
        get_partition_assignments(0.1 + (0.2 + 0.3)),
    )


def test_number_of_hot_keys_is_not_capped(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    counts_df = session.range(50_000).withColumn(
        "count", when(col("id") < 5000, 300_000).otherwise(10)
    )
    assert KeySkewStats(counts_df, ["id"]).hot.count() == 5000


def test_lookup_join_broadcasts_small_lookup_without_salting(spark):
    plan = physical_plan(lookup_join(spark.range(10**6), spark.range(10), ["id"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_many_to_many_join_distributes_hot_keys_on_either_side(strained, skewed):
    other_df = strained.range(120).select(
        when(col("id") < 40, 10).otherwise(col("id") % 40).alias("key"), "id"
    )
    for left, right in ((skewed, other_df), (other_df, skewed)):
        joined_df = many_to_many_join(left, right, ["key"])
        assert_tables_equal(joined_df, left.join(right, "key"))
        assert max_partition_fraction(joined_df) < 0.6


def test_many_to_many_join_distributes_keys_skewed_only_by_fan_out(strained):
    left, right = (
        strained.range(20).select((col("id") > 99).alias("key"), col("id").alias(name))
        for name in "ab"
    )
    joined_df = many_to_many_join(left, right, ["key"])
    assert (
        joined_df.distinct().count() == joined_df.count() == 400
        and max_partition_fraction(joined_df) < 0.7
    )


def test_positions_and_running_totals_respect_mixed_sort_directions(strained):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, 1, 2, 2, 2, 2]), name, rng.choice([None, 1.0, -4.0, 9.0]))
        for name in range(400)
    ]
    df = literal_frame(strained, rows, "score int, name int, amount double")
    order_by = [desc_nulls_last("score"), "name"]
    rows.sort(key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    totals = accumulate(row[2] or 0 for row in rows)
    expected = [
        (*row, row[2] and total, position)
        for position, (row, total) in enumerate(zip(rows, totals), start=1)
    ]

    totals_df = with_running_total(df, order_by, "amount", "so_far", position="place")
    assert [tuple(row) for row in totals_df.orderBy("place").collect()] == expected
    assert [
        row[:3]
        for row in with_position(df, order_by, "place").orderBy("place").collect()
    ] == rows
    assert with_position(df.limit(0), order_by, "place").isEmpty()


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 3)
    top_df = top_per_group(df, ["key"], [desc("id")], 2, "rank")
    assert sorted(row.id for row in top_df.collect()) == list(range(994, 1000))
    assert "Partial" in physical_plan(top_df)


@pytest.mark.parametrize("reach", [2, 60])
def test_blockwise_sliding_window_matches_native_window(strained, reach):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaaaaaabc"), rng.randrange(3), position, rng.random())
        for position in range(600)
    ]
    df = literal_frame(
        strained,
        [*rows, ("single", 0, 0, 1.0)],
        "key string, day int, place int, value double",
    )

    def build_columns(window):
        return {
            "mean": avg("value").over(window.rowsBetween(-reach, -1)),
            "later": lead("value", 3).over(window),
        }

    native_window = Window.partitionBy("key").orderBy("day", "place")
    windowed_df = with_sliding_window(
        df, "key", ["day", "place"], build_columns, index="index", before=reach, after=3
    )
    assert_tables_equal(
        windowed_df,
        df.withColumns(
            {
                "index": row_number().over(native_window) - 1,
                **build_columns(native_window),
            }
        ),
    )
    assert max_partition_fraction(windowed_df) < 0.6


def test_exact_quantiles_match_numpy(strained):
    rng = random.Random(4)
    generators = {
        "smooth": lambda: rng.gauss(0, 1),
        "mostly_one_value": lambda: 5.0 if rng.random() < 0.7 else rng.uniform(0, 10),
        "far_outliers": lambda: (
            rng.choice([1e308, -1e308]) if rng.random() < 0.01 else rng.random() * 1e-9
        ),
        "many_magnitudes": lambda: 10.0 ** rng.uniform(-12, 12),
        "sparse": lambda: rng.random() if rng.random() < 0.005 else None,
        "constant": lambda: -0.0,
    }
    rows = [[generate() for generate in generators.values()] for _ in range(1500)]
    df = literal_frame(
        strained, rows, ", ".join(f"{name} double" for name in generators)
    )
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    actual = exact_quantiles(df, list(generators), probabilities)
    for name, values in zip(generators, zip(*rows)):
        expected = np.quantile(
            [value for value in values if value is not None], probabilities
        )
        assert actual[name] == pytest.approx(expected, rel=1e-12, abs=0), name


def test_exact_quantiles_handle_infinity(strained):
    df = literal_frame(
        strained,
        [[value] for value in (-math.inf, *map(float, range(99)), math.inf)],
        "x double",
    )
    assert exact_quantiles(df, ["x"], [0.5, 1.0]) == {"x": [49.0, math.inf]}


def test_median_imputation_leaves_all_null_column_unchanged(spark):
    df = literal_frame(
        spark, [(1.0, None), (None, None), (4.0, None)], "some double, none double"
    )
    imputed_rows = fill_with_medians(df, ["some", "none"]).collect()
    assert sorted(map(tuple, imputed_rows)) == [(1, None), (2.5, None), (4, None)]
