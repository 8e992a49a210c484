"""Tests that exports are written without a shuffle and that reading a selection scans only its own files."""

from __future__ import annotations

from itinera.operators import downloads
from itinera.sources.layers import Layers
from tests.comparing import assert_rows, assert_tables_equal


def test_export_stats_and_reads_span_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(downloads, "ROWS_PER_FILE", 10)
    priority_expr = "if(id = 40, NULL, double(id)) AS marketing_priority"
    df = spark.range(0, 75, numPartitions=1).selectExpr(
        "id div 25 AS selection_id", priority_expr
    )
    layers = Layers(spark, tmp_path)
    stats_df = downloads.export_selections(
        layers, "some", df, spark.range(1, 4).toDF("selection_id")
    )
    assert_rows(
        stats_df,
        (1, "some", 25, 1, 1, 885),
        (2, "some", 25, 1, 0, 1550),
        (3, "some", 0, 1, 0, 0),
    )
    exported_df = downloads.read_export(layers, "some", 1)
    assert_tables_equal(exported_df, df.filter("selection_id = 1").drop("selection_id"))
    assert (len(exported_df.inputFiles()), len(list(tmp_path.rglob("*.csv")))) == (3, 8)
    assert downloads.read_export(layers, "some", 3).isEmpty()
