"""Streaming jobs that merge each micro-batch into a stored table using the same operators as the batch queries.

Late data is never dropped, so there are no watermarks and the stored table serves as the state. Every merge is
order-independent (sum, minimum, latest N), so neither arrival order nor batch boundaries affect the result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit
from pyspark.sql.streaming import StreamingQuery

from itinera.functions.convert import utc_day
from itinera.operators import cleaning, gold, publish, signals
from itinera.operators.cleaning import KEY_COLUMNS
from itinera.scale.frames import literal_frame, alias_columns, union_by_name
from itinera.session import run_concurrently
from itinera.sources.landing import LOADED, REJECTED, Deliveries, rejected_files
from itinera.sources.layers import Layers
from itinera.sources.storage import stage, staging_scope
from itinera.sources.tables import DATASETS
from itinera.streaming.stores import AppendTable, KeyedTable

LIVE = "live"
CHECKPOINTS = "checkpoints"


class StreamJob(ABC):
    """Base streaming job. Its checkpoint and tables share an output directory; restarting there resumes the job."""

    name: str
    table: AppendTable

    def __init__(self, layers: Layers):
        self.layers = layers

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored tables. Must be idempotent when a batch is replayed."""

    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the job with the arguments of ``DataStreamWriter.trigger``, such as ``processingTime="1 minute"``."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.layers.path(CHECKPOINTS, self.name)
        )
        return (
            writer.foreachBatch(self._absorb_in_scope)
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        if not self.table.batches():
            # No data has arrived yet; process an empty batch to initialize the table schemas.
            self._absorb_in_scope(
                literal_frame(self.layers.spark, [], stream_df.schema), -1
            )
        return self.result()

    def _absorb_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(self.layers.spark):
            self.absorb(batch_df, batch_id)

    def _appended(self, name: str) -> AppendTable:
        return AppendTable(self.layers.spark, self.layers.path(LIVE, name))

    def _keyed(self, *keys: str) -> KeyedTable:
        return KeyedTable(self.layers.spark, self.layers.path(LIVE, self.name), keys)


class DeliveryLog(StreamJob):
    """Ingests delivered files into one raw table per feed and tracks load statistics per feed and day."""

    name = "daily_deliveries"
    _DAY = ("feed", "file_day")

    def __init__(self, layers: Layers):
        super().__init__(layers)
        self.table = self._keyed(*self._DAY)
        self.raw_tables = {feed: self._appended(f"raw_{feed}") for feed in DATASETS}
        self.rejected = self._appended("rejected_files")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries = Deliveries.parse(batch_df).staged()
        audit_df = deliveries.audit()
        metrics = {
            "file_count": 1,
            "loaded_files": (col("status") == LOADED).cast("int"),
            "rejected_files": col("status").isin(*REJECTED).cast("int"),
            "loaded_rows": coalesce("row_count", lit(0)),
        }

        def aggregate_daily(df: DataFrame) -> DataFrame:
            return df.groupBy(*self._DAY).agg(
                *(F.sum(name).alias(name) for name in metrics)
            )

        daily_df = aggregate_daily(
            audit_df.select(
                "feed",
                utc_day(col("modified_at")).alias("file_day"),
                *alias_columns(metrics),
            )
        )
        writes = {
            feed: partial(
                self.raw_tables[feed].write, batch_id, deliveries.raw_table(feed)
            )
            for feed in DATASETS
        }
        writes["rejected"] = partial(
            self.rejected.write, batch_id, rejected_files(audit_df)
        )
        writes["days"] = partial(self.table.upsert, batch_id, daily_df, aggregate_daily)
        run_concurrently(self.layers.spark, writes)


class DestinationMaster(StreamJob):
    """Maintains the cleaned master table, deduplicated to the earliest source row per destination."""

    name = "destination_master"

    def __init__(self, layers: Layers, names_df: DataFrame):
        super().__init__(layers)
        self.table = self._keyed(*KEY_COLUMNS)
        self._names = names_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            batch_id,
            cleaning.clean_destinations(batch_df, self._names),
            cleaning.earliest_per_destination,
        )


class ReviewAggregates(StreamJob):
    """Maintains review volume, mean score and mean sentiment per destination, along with their partial aggregates."""

    name = "review_aggregates"

    def __init__(self, layers: Layers, names_df: DataFrame):
        super().__init__(layers)
        self.table = self._keyed(*KEY_COLUMNS)
        self._names = names_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge(aggregates_df: DataFrame) -> DataFrame:
            return signals.merge_tallies(aggregates_df).withColumns(
                signals.review_measures()
            )

        self.table.upsert(
            batch_id,
            signals.aggregate_raw_feeds({"reviews": batch_df}, self._names),
            merge,
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*KEY_COLUMNS, *signals.review_measures())


class MarketTrend(StreamJob):
    """Maintains each country's trend, retaining the latest rows of its series so late data can be merged in order."""

    name = "market_trend"

    def __init__(self, layers: Layers):
        super().__init__(layers)
        self.table = self._keyed("country")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge(recent_df: DataFrame) -> DataFrame:
            exploded_df = recent_df.select("country", inline("recent"))
            return signals.recent_demand(exploded_df).withColumns(
                signals.trend_measures()
            )

        self.table.upsert(
            batch_id, signals.recent_demand(cleaning.clean_market(batch_df)), merge
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("recent")


class CampaignAlerts(StreamJob):
    """Appends an alert for each campaign whose status is inconsistent with its ROI or that has no valid budget."""

    name = "campaign_alerts"

    def __init__(self, layers: Layers, names_df: DataFrame):
        super().__init__(layers)
        self.table = self._appended(self.name)
        self._names = names_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, cleaning.campaign_anomalies(batch_df, self._names))


class GoldRefresh(StreamJob):
    """Maintains partial aggregates of all three feeds and publishes the gold table and recommendations in one release.

    Scores are normalized against the extremes across all destinations, so each refresh rescores every destination.
    Rescoring uses the stored aggregates, so no feed row is read twice. The input stream must come from ``combine``.
    """

    name = "destination_tallies"

    def __init__(
        self,
        layers: Layers,
        destinations: DataFrame,
        market: DataFrame,
        names_df: DataFrame,
    ):
        super().__init__(layers)
        # Every refresh reads all keys, so snapshot each batch to avoid resolving the latest version per key on read.
        self.table = KeyedTable(
            layers.spark, layers.path(LIVE, self.name), KEY_COLUMNS, snapshot_interval=1
        )
        self._names = names_df
        self._destinations = stage(destinations)
        self._trend = stage(signals.market_trend(market))
        self._releases = publish.ReleasePublisher(layers)

    @staticmethod
    def combine(feeds: Mapping[str, DataFrame]) -> DataFrame:
        """Union the three raw feed streams so that a single checkpoint tracks all of their offsets."""
        return union_by_name(
            signals.to_partial_aggregates(feed, cleaner(feeds[feed]))
            for feed, cleaner in cleaning.FEED_VALUE_CLEANERS.items()
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            batch_id,
            signals.resolve_aggregate_keys(
                signals.merge_tallies(batch_df), self._names
            ),
            signals.merge_tallies,
        )
        self._releases.publish(
            gold.attach_signals(self._destinations, self.table.read(), self._trend)
        )

    def result(self) -> DataFrame:
        return publish.read_gold(publish.current_release(self.layers))
