"""Skew-resistant equi-joins that spread hot keys across tasks by salting.

Spark broadcasts a side that fits under its broadcast threshold, in which case skew is harmless. Larger joins shuffle,
so the rows of each hot key are split into salt buckets and their matching rows are replicated to every bucket.
Hot key detection affects only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from itinera.scale import parcels
from itinera.scale.frames import union_by_name
from itinera.session import max_group_rows, shuffle_partitions
from itinera.sources.storage import stage

# Expected number of sampled rows for a key at the group size limit. Determines the sampling fraction.
_SAMPLE_ROWS_AT_LIMIT = 100
# Salt buckets are hashed to partitions. With this many per task, the busiest gets at most about twice the average load.
_SALT_BUCKETS_PER_TASK = 16
# Approximate number of rows, across both sides, that a packed join task holds in memory.
_PACKED_ROWS_PER_TASK = 750_000
_SALT_COLUMN = "_salt"


class KeySkewStats:
    """Per-key row counts for hot key detection, evaluated at most once even when shared by several joins.

    A key is hot if its row count exceeds both ``limit`` and one sixteenth of the average rows per task.
    All hot keys are salted, and the second condition bounds them to fewer than sixteen per task.
    """

    def __init__(
        self,
        counts: DataFrame,
        keys: Sequence[str],
        size: str = "count",
        limit: int | None = None,
        tasks: int | None = None,
    ):
        self._counts = counts
        self._keys = keys
        self._size = size
        self._limit = limit or max_group_rows(counts.sparkSession)
        self._tasks = tasks

    @classmethod
    def counted(cls, df: DataFrame, keys: Sequence[str]) -> KeySkewStats:
        """Build stats from exact key counts."""
        return cls(df.groupBy(*keys).count(), keys)

    @classmethod
    def sampled(
        cls, df: DataFrame, keys: Sequence[str], tasks: int | None = None
    ) -> KeySkewStats:
        """Estimate key counts from a sample, for a shuffle into ``tasks`` partitions (default: the session setting)."""
        return cls(_estimate_key_counts(df, keys), keys, tasks=tasks)

    @cached_property
    def hot(self) -> DataFrame | None:
        """Hot key counts with their ``_key_hash`` and number of salt buckets (``_slices``), or None if no key is hot."""
        spark = self._counts.sparkSession
        key_count = col(self._size)
        max_buckets = _SALT_BUCKETS_PER_TASK * (
            self._tasks or shuffle_partitions(spark)
        )
        skew_threshold = self._counts.agg(
            greatest(F.sum(key_count) / max_buckets, lit(self._limit))
        ).scalar()
        num_buckets = least(
            ceil(_SALT_BUCKETS_PER_TASK * key_count / skew_threshold), lit(max_buckets)
        ).cast("int")
        salt_columns = {"_key_hash": xxhash64(*self._keys), "_slices": num_buckets}
        hot_keys_table = (
            self._counts.filter(key_count > skew_threshold)
            .withColumns(salt_columns)
            .drop(*self._keys)
            .toArrow()
        )
        return (
            spark.createDataFrame(hot_keys_table) if hot_keys_table.num_rows else None
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sizes: KeySkewStats | None = None,
) -> DataFrame:
    """Left or inner join ``df`` to ``lookup_df``, which must have one row per key.

    Unless ``sizes`` provides the key counts of ``df``, hot keys are detected by sampling. Sampling scans ``df`` a
    second time, so materialize it first if it is expensive to compute.
    """
    hot_keys_df = (
        None
        if fits_broadcast(lookup_df)
        else (sizes or KeySkewStats.sampled(df, keys)).hot
    )
    df, lookup_df, join_keys = _salt_hot_keys(df, lookup_df, keys, hot_keys_df)
    return df.join(lookup_df, join_keys, how).drop(_SALT_COLUMN)


def packed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` on string keys, using the packed shuffle in ``parcels`` for large inputs.

    Intended for narrow DataFrames that are cheap to count.
    """
    spark = df.sparkSession
    if fits_broadcast(lookup_df) or (row_count := df.count()) <= max_group_rows(spark):
        return lookup_join(df, lookup_df, keys)
    tasks = max(
        spark.sparkContext.defaultParallelism,
        (row_count + lookup_df.count()) // _PACKED_ROWS_PER_TASK + 1,
    )
    if not parcels.should_pack(tasks, df, lookup_df):
        return lookup_join(df, lookup_df, keys)
    counts = stage(
        union_by_name(
            _estimate_key_counts(side_df, keys) for side_df in (df, lookup_df)
        )
    )
    total_counts_df = counts.groupBy(*keys).agg(F.sum("count").alias("count"))
    df, lookup_df, join_keys = _salt_hot_keys(
        df, lookup_df, keys, KeySkewStats(total_counts_df, keys, tasks=tasks).hot
    )
    return parcels.left_join(
        df, lookup_df, join_keys, tasks, _build_partition_hash(counts, join_keys, tasks)
    ).drop(_SALT_COLUMN)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have multiple rows per key.

    Hot keys are detected by their output row count. Each is salted on the side where it has more rows and
    replicated on the other.
    """
    hot_keys_df = (
        None
        if fits_broadcast(left) or fits_broadcast(right)
        else _compute_join_skew(left, right, keys).hot
    )
    if hot_keys_df is None:
        return left.join(right, list(keys))
    # A small input can fan out to a large output, so partitions must not be coalesced based on input size.
    tasks = shuffle_partitions(left.sparkSession)
    join_keys = [*keys, _SALT_COLUMN]
    left_is_larger = col("_left_rows") >= col("_right_rows")
    left = _with_salt(
        left, keys, hot_keys_df.withColumn("_dealt", left_is_larger)
    ).repartition(tasks, *join_keys)
    right = _with_salt(
        right, keys, hot_keys_df.withColumn("_dealt", ~left_is_larger)
    ).repartition(tasks, *join_keys)
    return left.join(right, join_keys).drop(_SALT_COLUMN)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size for this side is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_group_rows(df.sparkSession))
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("count"))
    )


def _build_partition_hash(counts: DataFrame, keys: Sequence[str], tasks: int) -> Column:
    """Return a hash of the first key, or of all keys for rows whose first key is hot.

    Packed blocks are dictionary-encoded and store each distinct string once. Partitioning by all keys would give nearly
    every row of a small block a distinct first key, so the shuffle size would grow faster than the table.
    """
    first_key_hash = xxhash64(keys[0])
    hot_keys_df = KeySkewStats(
        counts.groupBy(keys[0]).agg(F.sum("count").alias("count")),
        keys[:1],
        tasks=tasks,
    ).hot
    if hot_keys_df is None:
        return first_key_hash
    return when(
        first_key_hash.isin([row["_key_hash"] for row in hot_keys_df.collect()]),
        xxhash64(*keys),
    ).otherwise(first_key_hash)


def _compute_join_skew(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> KeySkewStats:
    left_counts = left.groupBy(*keys).agg(count("*").alias("_left_rows"))
    counts = left_counts.join(
        right.groupBy(*keys).agg(count("*").alias("_right_rows")), list(keys)
    )
    return KeySkewStats(
        counts.withColumn(
            "count", col("_left_rows").cast("double") * col("_right_rows")
        ),
        keys,
    )


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt any hot keys in ``df``, replicate their lookup rows, and return both sides with the join keys."""
    if hot_keys_df is None:
        return df, lookup_df, list(keys)
    df = _with_salt(df, keys, hot_keys_df.withColumn("_dealt", lit(True)))
    lookup_df = _with_salt(
        lookup_df, keys, hot_keys_df.withColumn("_dealt", lit(False))
    )
    return df, lookup_df, [*keys, _SALT_COLUMN]


def _with_salt(df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame) -> DataFrame:
    """Assign each hot key row to one salt bucket if ``_dealt`` is true, otherwise replicate it to every bucket."""
    # The salt must be deterministic across task retries. That rules out random values and floating-point columns,
    # whose last digits can depend on summation order. The partition ID spreads out exact duplicates.
    non_float_columns = [
        name
        for name, dtype in df.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    hashed_df = df.withColumns(
        {
            "_key_hash": xxhash64(*keys),
            "_draw": F.hash(spark_partition_id(), *non_float_columns),
        }
    )
    salts = (
        when(isnull("_slices"), array(lit(0)))
        .when(col("_dealt"), array(pmod("_draw", "_slices")))
        .otherwise(sequence(lit(0), col("_slices") - 1))
    )
    buckets_df = broadcast(hot_keys_df.select("_key_hash", "_slices", "_dealt"))
    return hashed_df.join(buckets_df, "_key_hash", "left").select(
        *df.columns, explode(salts).alias(_SALT_COLUMN)
    )
