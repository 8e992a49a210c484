"""Tests for the storage layers: a batch run writes consistent outputs, and a rerun overwrites them."""

from __future__ import annotations

import logging
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from itinera import cli
from itinera.forecasting import features, splits
from itinera.forecasting.models import FULL_SUITE, SHORT_SUITE
from itinera.plans import quality
from itinera.scale.frames import literal_frame
from itinera.sources import storage
from itinera.sources.layers import Layers
from tests import samples
from tests.comparing import assert_tables_equal

COLUMN_BY_MODEL = {model.name: model.column for model in (*FULL_SUITE, *SHORT_SUITE)}


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory) -> Path:
    """Create an output directory with stale files that simulate an interrupted run."""
    batch_dir = tmp_path_factory.mktemp("batch")
    for stale_path in (
        "processed/clean_reviews",
        "gold/gold_table",
        "models/best_model/country_levels",
    ):
        samples.write_table(
            batch_dir / stale_path / "part-0.parquet",
            "reviews",
            [("Stale", "Row", None, None)],
        )
    return batch_dir


def test_invalid_rows_are_written_once_per_violated_rule(spark, awkward_dir, tmp_path):
    violation_counts = {
        row.rule_name: row.violations
        for row in quality.rule_violations(spark, awkward_dir, tmp_path).collect()
    }
    invalid_rows = pq.read_table(tmp_path / "reports" / "rule_offenders").to_pylist()
    assert Counter(row["rule_name"] for row in invalid_rows) == Counter(
        violation_counts
    )
    assert all(
        row["cost"] <= 0
        for row in invalid_rows
        if row["rule_name"] == "cost_not_positive"
    )


def test_csv_exports_round_trip(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "#é🙂",
        "null",
    ]
    df = literal_frame(
        spark,
        [(text, 0.1 + 0.2, None) for text in texts],
        "text string, number double, flag boolean",
    )
    assert_tables_equal(Layers(spark, tmp_path).export("texts", df), df)


def test_staging_scope_uses_shared_root_and_cleans_up_only_its_own_tables(spark):
    shared_root = Path(storage.get_shared_root(spark).removeprefix("file:"))
    unscoped_df = storage.stage(spark.range(3))
    with storage.staging_scope(spark):
        staging_dir = Path(
            storage.stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        ).parent
        assert staging_dir.parent == shared_root and staging_dir.exists()
    assert not staging_dir.exists() and unscoped_df.count() == 3


def test_shared_root_is_stable_across_sessions_and_requires_checkpoint_dir_on_cluster():
    def resolve_root(master: str, checkpoint_dir: str | None = None) -> str:
        spark_context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: checkpoint_dir
        )
        return storage.get_shared_root(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )

    assert resolve_root("local") == resolve_root("local[4]")
    assert (
        resolve_root("yarn", "hdfs:/cp/first-run")
        == resolve_root("yarn", "hdfs:/cp/second-run")
        == "hdfs:/cp/itinera"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_root("yarn")


def test_cli_exports_csv_and_fails_on_missing_input(spark, small_dir, tmp_path, capsys):
    options = ["--output-dir", str(tmp_path), "--max-per-country", "1", "--csv"]
    assert cli.main(["recommendations", small_dir, *options]) == 0
    assert "rank_country" in capsys.readouterr().out
    exported_df = spark.read.csv(
        f"{tmp_path}/exports/recommendations_result", header=True
    )
    assert {row.rank_country for row in exported_df.collect()} == {"1"}
    assert cli.main(["clean_market", str(tmp_path / "nowhere")]) == 1
