"""Parquet tables with exactly-once micro-batch writes.

Each batch writes its own ``batch=<id>`` directory and reads state only from earlier batches. When Spark replays a
batch after a restart, a committed directory is left unchanged and a partially written one is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, row_number
from pyspark.sql.types import StructType

from itinera.session import state_buckets
from itinera.sources.storage import (
    OwnedFolders,
    is_complete,
    overwrite_writer,
    stage,
    list_subfolders,
)

SNAPSHOT_INTERVAL = 16
_BATCH_PREFIX = "batch="


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches. Only the latest batch can be partially written."""
        batch_dirs = (
            name
            for name in list_subfolders(self._spark, self._folder)
            if name.startswith(_BATCH_PREFIX)
        )
        ids = sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in batch_dirs)
        return (
            ids
            if not ids or is_complete(self._spark, self._path(ids[-1]))
            else ids[:-1]
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write one batch, skipping it if it is already committed."""
        if self._is_new(batch_id):
            self._store(batch_id, df)
            self._latest = batch_id

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._spark.read.parquet(*map(self._path, self.batches()))

    @cached_property
    def _latest(self) -> int | None:
        """The latest committed batch ID. Safe to cache because a table has a single writer."""
        return max(self.batches(), default=None)

    def _is_new(self, batch_id: int) -> bool:
        if self._latest is not None and self._latest > batch_id:
            raise RuntimeError(
                f"{self._folder} is ahead of batch {batch_id}: it belongs to another checkpoint"
            )
        return self._latest != batch_id

    def _store(self, batch_id: int, df: DataFrame) -> None:
        overwrite_writer(df).parquet(self._path(batch_id))

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/{_BATCH_PREFIX}{batch_id}"


class KeyedTable(AppendTable):
    """A table with one current row per key, using null-safe key equality.

    Rows are hash-partitioned into buckets by key. A batch reads only the affected buckets and writes only the changed
    keys. Every ``snapshot_interval`` batches, a full snapshot is written instead. Batches that this writer stored
    before the previous snapshot are then deleted, which gives in-flight readers a full interval to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_interval: int = SNAPSHOT_INTERVAL,
    ):
        super().__init__(spark, path)
        self._keys = keys
        self._snapshot_interval = snapshot_interval
        self._own = OwnedFolders(spark)
        self._layout_folder = f"{path}/layout"

    def upsert(
        self,
        batch_id: int,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge a batch of updates into the table.

        ``merge_fn`` receives the union of the updates and the existing rows for their keys, with the columns of
        ``updates_df``. It must return one row per key with at least those columns.
        """
        if not self._is_new(batch_id):
            return
        committed_ids = self.batches()
        if not committed_ids:
            existing_df = updates_df.limit(0)
        elif self._is_snapshot(batch_id):
            existing_df = self._current(committed_ids)
        else:
            updates_df = stage(updates_df)
            existing_df = self._current(committed_ids, only_keys_of=updates_df)
        self.write(
            batch_id,
            merge_fn(updates_df.unionByName(existing_df.select(*updates_df.columns))),
        )
        if self._is_snapshot(batch_id):
            self._own.remove(
                map(
                    self._path,
                    set(committed_ids).difference(self._in_force(committed_ids)),
                )
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self.batches())

    @cached_property
    def _layout(self) -> StructType:
        """The stored schema. The ``bucket`` column's metadata holds the bucket count, fixed by the first batch."""
        return self._spark.read.parquet(self._layout_folder).schema

    def _bucket(self) -> Column:
        return pmod(F.hash(*self._keys), lit(self._layout["bucket"].metadata["count"]))

    def _store(self, batch_id: int, df: DataFrame) -> None:
        if self._latest is None:
            bucket_col = lit(0).alias(
                "bucket", metadata={"count": state_buckets(self._spark)}
            )
            overwrite_writer(df.select("*", bucket_col).limit(0)).parquet(
                self._layout_folder
            )
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        overwrite_writer(bucketed_df).partitionBy("bucket").parquet(
            self._own.claim(self._path(batch_id))
        )

    def _is_snapshot(self, batch_id: int) -> bool:
        return batch_id % self._snapshot_interval == 0

    def _in_force(self, batch_ids: Sequence[int]) -> list[int]:
        """Return the IDs of the latest snapshot and all subsequent batches."""
        last_snapshot = max(
            filter(self._is_snapshot, batch_ids), default=min(batch_ids, default=0)
        )
        return [batch_id for batch_id in batch_ids if batch_id >= last_snapshot]

    def _current(
        self, batch_ids: Sequence[int], only_keys_of: DataFrame | None = None
    ) -> DataFrame:
        reader = self._spark.read.schema(
            StructType(list(self._layout)).add("batch", "long")
        )
        active_ids = self._in_force(batch_ids)
        versions_df = reader.option("basePath", self._folder).parquet(
            *map(self._path, active_ids)
        )
        if only_keys_of is not None:
            affected_buckets = only_keys_of.agg(collect_set(self._bucket())).first()[0]
            join_condition = [
                versions_df[key].eqNullSafe(only_keys_of[key]) for key in self._keys
            ]
            versions_df = versions_df.filter(col("bucket").isin(affected_buckets)).join(
                only_keys_of, join_condition, "left_semi"
            )
        if len(active_ids) == 1:
            return versions_df.drop("batch", "bucket")
        version_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("batch"))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", "batch", "bucket")
        )
