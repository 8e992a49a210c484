"""Tests that the running aggregates used to refresh the gold table are read without a shuffle."""

from __future__ import annotations

from itinera.operators.signals import merge_tallies
from itinera.scale.frames import literal_frame
from itinera.sources.layers import Layers
from itinera.streaming.jobs import GoldRefresh
from tests.comparing import assert_rows, physical_plan


def test_upserted_aggregates_are_read_without_shuffle(spark, tmp_path):
    empty_df = literal_frame(
        spark, [], "row_seq bigint, country string, month date, demand_index double"
    )
    table = GoldRefresh(Layers(spark, tmp_path), empty_df, empty_df, empty_df).table
    for batch_id, rows in enumerate(
        [[("Ost", "Alba", 1), ("Ost", None, 2)], [("Ost", None, 3)]]
    ):
        updates_df = literal_frame(
            spark, rows, "country string, destination string, review_rows bigint"
        )
        table.upsert(batch_id, updates_df, merge_tallies)
    assert_rows(table.read(), ("Ost", "Alba", 1), ("Ost", None, 5))
    assert "Exchange" not in physical_plan(table.read())
