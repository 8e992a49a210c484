"""Aggregating the clean feeds requires only one small shuffle."""

from __future__ import annotations

from itinera.operators import gold
from itinera.operators.cleaning import clean_datasets
from itinera.sources.tables import read_datasets, read_destination_names
from tests.comparing import assert_tables_equal, physical_plan
from tests.test_parcels import get_shuffled_columns


def test_clean_feeds_are_not_shuffled_before_they_are_merged(
    spark, awkward_dir, monkeypatch
):
    raw_datasets = read_datasets(spark, awkward_dir)
    names_df = read_destination_names(spark, awkward_dir)
    expected = gold.signals_from_raw(raw_datasets, names_df)
    captured_dfs = []
    original = gold.attach_signals
    monkeypatch.setattr(
        gold,
        "attach_signals",
        lambda *args: captured_dfs.append(args[1]) or original(*args),
    )
    assert_tables_equal(
        gold.signals_from_clean(clean_datasets(raw_datasets, names_df)), expected
    )
    assert [get_shuffled_columns(df) for df in captured_dfs] == [set()]
