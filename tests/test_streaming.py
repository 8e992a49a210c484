"""Streaming jobs match the batch query result after resuming from a stop or a crash."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from itinera.operators import publish
from itinera.plans import scoring, streams
from itinera.scale.frames import literal_frame
from itinera.sources.layers import Layers
from itinera.sources.tables import SourceError, read_destination_names, table_path
from itinera.streaming import jobs
from itinera.streaming.inputs import read_parquet_stream
from itinera.streaming.stores import KeyedTable
from tests import samples
from tests.comparing import assert_tables_equal, run_reference_sql

OLD_TIMESTAMP = 1_000_000_000


def inject_failure_before_commit(
    job: jobs.StreamJob, failing_batch_id: int
) -> jobs.StreamJob:
    """Make the job fail after writing a micro-batch but before Spark commits it, so that the batch is replayed."""
    process_batch = job.absorb

    def process_batch_and_fail(batch, batch_id):
        process_batch(batch, batch_id)
        if batch_id == failing_batch_id:
            raise RuntimeError("made-up crash")

    job.absorb = process_batch_and_fail
    return job


@pytest.mark.parametrize(
    "make_job, table, expected",
    [
        (jobs.DestinationMaster, "destinations", "clean_destinations"),
        (jobs.ReviewAggregates, "reviews", "review_aggregates"),
        (jobs.CampaignAlerts, "campaigns", "campaign_anomalies"),
        (
            lambda layers, names_df: jobs.MarketTrend(layers),
            "market_signals",
            "market_trend",
        ),
    ],
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, make_job, table, expected
):
    rows = samples.make_dirty_skewed_tables()[table]
    input_dir = tmp_path / "inbox"
    layers = Layers(spark, tmp_path / "out")
    names_df = read_destination_names(spark, awkward_dir)
    for part in (0, 1):
        samples.write_table(input_dir / f"{part}.parquet", table, rows[part::3])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_failure_before_commit(make_job(layers, names_df), 1).catch_up(
            read_parquet_stream(spark, str(input_dir), table, 1)
        )

    samples.write_table(input_dir / "2.parquet", table, rows[2::3])
    os.utime(input_dir / "2.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
    resumed_job = make_job(layers, names_df)
    assert_tables_equal(
        resumed_job.catch_up(read_parquet_stream(spark, str(input_dir), table, 1)),
        run_reference_sql(expected, awkward_dir),
    )
    assert resumed_job.table.batches() == [0, 1, 2]


def test_gold_refresh_reflects_all_ingested_rows(spark, awkward_dir, tmp_path):
    tables = samples.make_dirty_skewed_tables()
    feeds = {
        table: tables.pop(table)
        for table in ("reviews", "external_factors", "campaigns")
    }
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for table, rows in tables.items():
        samples.write_table(table_path(source_dir, table), table, rows)
    for table in feeds:
        (source_dir / f"{table}.parquet").mkdir()
    static_source_dir = samples.write_sources(tmp_path / "static", **tables)
    assert_tables_equal(
        streams.stream_gold_refresh(spark, source_dir, output_dir),
        run_reference_sql("gold_table", static_source_dir),
    )

    for incoming_tables in (["reviews"], ["external_factors", "campaigns"]):
        for table in incoming_tables:
            samples.write_table(
                source_dir / f"{table}.parquet" / "new.parquet", table, feeds[table]
            )
        refreshed_df = streams.stream_gold_refresh(spark, source_dir, output_dir)
    assert_tables_equal(refreshed_df, run_reference_sql("gold_table", awkward_dir))
    release = publish.current_release(Layers(spark, output_dir))
    assert_tables_equal(
        publish.read_recommendations(release),
        run_reference_sql("recommendations", awkward_dir),
    )


def test_failed_refresh_keeps_previous_release_current(
    spark, awkward_dir, tmp_path, monkeypatch
):
    layers = Layers(spark, tmp_path)
    signals_df = scoring.gold_signals(spark, awkward_dir)
    publisher = publish.ReleasePublisher(layers)

    def get_published_countries() -> list[set[str]]:
        release = publish.current_release(layers)
        tables = publish.read_gold(release), publish.read_recommendations(release)
        return [{row.country for row in table.collect()} for table in tables]

    publisher.publish(signals_df.filter("country = 'USA'"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(publish, "store_recommendations", lambda *_: 1 / 0)
        publisher.publish(signals_df)
    assert get_published_countries() == [{"USA"}, {"USA"}]
    for _ in range(2):
        publisher.publish(signals_df.filter(col("country") == samples.SKEWED_COUNTRY))
    assert get_published_countries() == [
        {samples.SKEWED_COUNTRY},
        {samples.SKEWED_COUNTRY},
    ]
    assert sorted(os.listdir(tmp_path / "releases")) == ["2", "3", "4"]


def test_stream_fails_when_single_file_source_is_overwritten(spark, tmp_path):
    anomaly = ("Ost", "City_1", "unknown", None, 1, "FAIL")
    source_dir = samples.write_sources(tmp_path / "in", campaigns=[anomaly])
    for _ in range(2):
        assert (
            streams.stream_campaign_alerts(spark, source_dir, tmp_path / "out").count()
            == 1
        )
    samples.write_table(table_path(source_dir, "campaigns"), "campaigns", [anomaly] * 5)
    with pytest.raises(SourceError, match="has changed"):
        streams.stream_campaign_alerts(spark, source_dir, tmp_path / "out")


def test_files_are_ingested_exactly_once_and_counted_by_delivery_date(
    strained, tmp_path
):
    files = samples.make_landing_rows(
        ("market", "a.csv", "country\nOst\nWest"),
        ("market", "a.csv", "country\nOst\nWest"),
        ("market", "b.txt", "country\nOst"),
        ("reviews", "c.json", "[{"),
        ("brief", "d.csv", "prose"),
    )
    late_file = (6, "market", "late.csv", files[0][3].replace(day=1), "country\nNord")
    input_dir = tmp_path / "inbox"
    layers = Layers(strained, tmp_path / "out")
    samples.write_table(input_dir / "0.parquet", "landing_files", files[1:])
    with pytest.raises(StreamingQueryException):
        inject_failure_before_commit(jobs.DeliveryLog(layers), 0).catch_up(
            read_parquet_stream(strained, str(input_dir), "landing_files", 1)
        )
    samples.write_table(input_dir / "1.parquet", "landing_files", [files[0], late_file])

    job = jobs.DeliveryLog(layers)
    assert sorted(
        map(
            tuple,
            job.catch_up(
                read_parquet_stream(strained, str(input_dir), "landing_files", 1)
            ).collect(),
        )
    ) == [
        ("brief", date(2026, 1, 5), 1, 0, 0, 0),
        ("market", date(2026, 1, 1), 1, 1, 0, 1),
        ("market", date(2026, 1, 5), 3, 2, 1, 4),
        ("reviews", date(2026, 1, 5), 1, 0, 1, 0),
    ]
    assert Counter(
        row.file_id for row in job.raw_tables["market"].read().collect()
    ) == {1: 2, 2: 2, 6: 1}
    assert sorted(
        row.file_id for row in job.rejected.read().collect() if row.reason
    ) == [3, 4]


def test_single_file_table_is_replayed_in_multiple_batches(spark, small_dir, tmp_path):
    daily_counts_df = streams.stream_landing_files(spark, small_dir, tmp_path)
    expected_file_count = spark.read.parquet(
        table_path(small_dir, "landing_files")
    ).count()
    assert daily_counts_df.agg(F.sum("file_count")).first()[0] == expected_file_count
    assert jobs.DeliveryLog(Layers(spark, tmp_path)).table.batches() == [0, 1, 2]


def test_keyed_table_writes_deltas_and_periodic_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_interval=3)

    def upsert(batch_id: int, *keys: str | None) -> None:
        changes_df = literal_frame(
            spark, [(key, 1) for key in keys], "key string, seen bigint"
        )
        table.upsert(
            batch_id,
            changes_df,
            lambda df: df.groupBy("key").agg(F.sum("seen").alias("seen")),
        )

    for batch_id, keys in enumerate(
        [("a", "b", None), (None,), ("a", "a"), ("c",), (None,)]
    ):
        upsert(batch_id, *keys)
    upsert(4, None)
    (tmp_path / "batch=5").mkdir()

    assert dict(table.read().collect()) == {"a": 3, "b": 1, "c": 1, None: 3}
    assert [
        spark.read.parquet(f"{tmp_path}/batch={batch_id}").count()
        for batch_id in range(5)
    ] == [3, 1, 1, 4, 1]
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }
    with pytest.raises(RuntimeError, match="another checkpoint"):
        upsert(0, "a")

    upsert(5, "b")
    upsert(7, "c")
    assert dict(table.read().collect()) == {"a": 3, "b": 2, "c": 2, None: 3}


def test_upsert_prunes_buckets_and_snapshot_cleans_up_only_own_directories(
    spark, tmp_path
):
    def upsert(table: KeyedTable, batch_id: int, keys: range) -> None:
        changes_df = literal_frame(
            spark, [(key, 1) for key in keys], "key int, seen bigint"
        )
        table.upsert(
            batch_id,
            changes_df,
            lambda df: df.groupBy("key").agg(F.sum("seen").alias("seen")),
        )

    upsert(
        KeyedTable(spark, str(tmp_path), ["key"], snapshot_interval=2), 0, range(100)
    )
    other_bucket_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("batch=0/bucket=*/*.parquet")
        if 7 not in pq.read_table(path)["key"].to_pylist()
    }
    # Corrupt the other buckets for one batch to verify that the upsert does not read them.
    for path, content in other_bucket_files.items():
        path.write_bytes(bytes(len(content)))
    resumed_table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_interval=2)
    upsert(resumed_table, 1, range(7, 8))
    for path, content in other_bucket_files.items():
        path.write_bytes(content)
    for batch_id in (2, 3, 4):
        upsert(resumed_table, batch_id, range(0))

    assert len(other_bucket_files) == 7 and dict(
        resumed_table.read().collect()
    ) == dict.fromkeys(range(100), 1) | {7: 2}
    assert resumed_table.batches() == [0, 2, 3, 4]
