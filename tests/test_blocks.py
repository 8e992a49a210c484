"""Tests that binning rows before the shuffle produces the same blocks as binning them with Spark ML."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from itinera.forecasting import growing, trees
from itinera.forecasting.binning import FeatureBins, binned


def test_block_bins_match_spark_ml_pipeline_bins(spark):
    edge_case_expr = "element_at(array(-0D, 0D, -1.5D, 2D, 1.9D, double('inf'), -double('inf')), int(id % 7) + 1) AS edgy"
    columns = (
        "string(id % 9) AS country",
        "int(id div 18) AS time_index",
        "double(id) AS label",
        "1D AS flat",
        edge_case_expr,
    )
    df = spark.range(0, 400, 1, 2).selectExpr(*columns)
    bins = FeatureBins({"edgy": [-1.5, 0.0, 2.0], "time_index": [3.0, 7.5], "flat": []})
    bin_columns = list(map(binned, bins.cuts))
    partitioned_df = trees._repartition_and_sort(
        PipelineModel(bins.stages()).transform(df), bin_columns, 2
    )

    def collect_blocks(*args) -> list[tuple]:
        with growing.cache_blocks(*args) as blocks:
            return [
                (block.place, block.bins.tolist(), block.labels.tolist())
                for block in blocks.collect()
            ]

    assert collect_blocks(
        df, list(bins.cuts), 5, bins.cuts, ["country", "time_index"], 2
    ) == collect_blocks(partitioned_df, bin_columns, 5)


def test_unsorted_blocks_contain_each_row_once_with_correct_bins(spark, monkeypatch):
    monkeypatch.setattr(growing, "_BLOCK_ROWS", 30_000)
    df = spark.range(0, 95_000, 1, 1).selectExpr(
        "id AS label", "id % 3 AS a", "id AS b"
    )
    with growing.cache_unsorted_blocks(
        df, {"a": [1.0, 2.0], "b": [100.0]}, 4, 3
    ) as blocks:
        collected_blocks = blocks.collect()
    actual_rows = sorted(
        row for block in collected_blocks for row in zip(block.labels, *block.bins)
    )
    assert actual_rows == [
        (row_id, row_id % 3 + 1, 1 + (row_id >= 100)) for row_id in range(95_000)
    ]
    assert {block.place[0] for block in collected_blocks} == {0, 1, 2} and max(
        len(block.labels) for block in collected_blocks
    ) < 25_000
