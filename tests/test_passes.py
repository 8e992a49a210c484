"""Overhead of each pass over the training blocks, beyond computing the histograms."""

from __future__ import annotations

import gc

import numpy as np
import pytest
from pyspark import RDD

from itinera.forecasting import growing
from itinera.forecasting.growing import Block, Tree


def test_pass_avoids_block_deserialization_and_gc_scan_of_libraries(spark, monkeypatch):
    original = growing._residual_histograms
    max_tracked_objects = 50_000

    def histograms_with_gc_check(*args):
        if len(gc.get_objects()) > max_tracked_objects:
            raise RuntimeError("the libraries are still searched")
        return original(*args)

    monkeypatch.setattr(growing, "_residual_histograms", histograms_with_gc_check)
    df = spark.range(0, 100, 1, 2).selectExpr("id % 2 AS a", "id % 2 * 8 AS label")
    with growing.cache_blocks(df, ["a"], 2) as blocks:
        assert blocks.getStorageLevel().deserialized
        base_tree, first_tree = growing.grow_boosted_trees(
            blocks, 2, count=1, depth=1, learning_rate=0.1
        )
    assert (base_tree.means().tolist(), first_tree.means().tolist()) == (
        [4],
        [0, -4, 4],
    )


def test_small_blocks_are_coalesced_without_changing_samples(spark, monkeypatch):
    monkeypatch.setattr(growing, "_BLOCK_ROWS", 200)
    df = spark.range(0, 300, 1, 2).selectExpr("id", "id % 7 AS a", "id AS label")

    def get_block_layout(row_count: int | None) -> tuple:
        with growing.cache_blocks(df, ["a"], 7, None, ["id"], 5, row_count) as blocks:
            return blocks.getNumPartitions(), {
                block.place: block.labels.tolist() for block in blocks.collect()
            }

    assert get_block_layout(300) == (2, get_block_layout(None)[1])


def make_noisy_df(spark):
    bin_exprs = [f"pmod(hash(id, '{name}'), 9) AS {name}" for name in "abc"]
    df = spark.range(0, 2000, 1, 2).selectExpr("id", *bin_exprs)
    return df.selectExpr(
        "a", "b", "c", "a * a / 9 + sin(b) * c / 3 + hash(id) / 2e9 AS label"
    )


def assert_matches_levelwise_boosting(
    trees: list[Tree], blocks: list[Block], depth: int, learning_rate: float
) -> None:
    ensemble = [(trees[0], 1.0)]
    for actual in trees[1:]:
        expected, parents = Tree(), None
        for _ in range(depth):
            histograms = sum(
                growing._residual_histograms(ensemble, expected, 9, block)
                for block in blocks
            )
            expected, parents = growing._grow_level(expected, parents, histograms, 1)
        assert [split[:3] for split in actual.splits] == [
            split[:3] for split in expected.splits
        ]
        assert actual.means() == pytest.approx(expected.means(), abs=1e-12)
        ensemble.append((expected, learning_rate))


def test_boosted_trees_usually_skip_the_root_pass(spark, monkeypatch):
    passes, original = [], RDD.reduce
    monkeypatch.setattr(
        RDD, "reduce", lambda *args: passes.append(1) or original(*args)
    )
    with growing.cache_blocks(make_noisy_df(spark), "abc", 9) as blocks:
        trees = growing.grow_boosted_trees(
            blocks, 9, count=12, depth=3, learning_rate=0.1
        )
        assert len(trees) == 13 and len(passes) <= 12 * 2.5
        assert_matches_levelwise_boosting(trees, blocks.collect(), 3, 0.1)


@pytest.mark.parametrize("depth", [1, 3])
def test_mispredicted_root_split_does_not_change_trees(spark, monkeypatch, depth):
    original = growing._explained

    def explained_with_bias(tree, sizes):
        is_estimate = not set(tree.to_count) <= set(sizes)
        return original(tree, sizes) + is_estimate * 1e6j * (np.arange(9) == 0)

    monkeypatch.setattr(growing, "_explained", explained_with_bias)
    with growing.cache_blocks(make_noisy_df(spark), "abc", 9) as blocks:
        trees = growing.grow_boosted_trees(
            blocks, 9, count=4, depth=depth, learning_rate=0.5
        )
        assert_matches_levelwise_boosting(trees, blocks.collect(), depth, 0.5)


def test_boosting_continues_when_no_splits_remain(spark):
    df = spark.range(0, 100, 1, 2).selectExpr("id % 2 AS a", "id % 2 * 8 AS label")
    with growing.cache_blocks(df, ["a"], 2) as blocks:
        trees = growing.grow_boosted_trees(
            blocks, 2, count=3, depth=3, learning_rate=1.0
        )
    assert [tree.means().tolist() for tree in trees] == [[4], [0, -4, 4], [0], [0]]
