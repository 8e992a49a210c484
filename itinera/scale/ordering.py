"""Global row numbers, running totals and top-k queries that avoid a single-partition sort of the whole table.

Every ``order`` must be a total order, meaning it ends in tiebreaker columns that uniquely identify each row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from itinera.functions.numeric import total
from itinera.scale.frames import literal_frame
from itinera.sources.storage import stage

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_position(
    df: DataFrame, order: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Add a global row number in ``order``, starting at ``start``."""
    partitioned_df = _range_partition_with_offsets(df, order, lit(0.0))
    return partitioned_df.select(
        *df.columns, (col("_rows_before") + col("_slot") + start).alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    order: Order,
    amount_col: str,
    output_col: str,
    position: str | None = None,
) -> DataFrame:
    """Add the inclusive running total of ``amount_col`` and, optionally, a 1-based row number named ``position``.

    Rows with a null amount do not contribute to the total and get a null running total.
    """
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_columns = {
        output_col: when(
            col(amount_col).isNotNull(),
            col("_amount_before") + F.sum(amount_col).over(running_window),
        )
    }
    if position:
        new_columns[position] = col("_rows_before") + col("_slot") + 1
    return (
        _range_partition_with_offsets(df, order, col(amount_col))
        .withColumns(new_columns)
        .select(*df.columns, *new_columns)
    )


def top_ranked(df: DataFrame, order: Order, k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based rank.

    Spark also applies the rank filter before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def _range_partition_with_offsets(
    df: DataFrame, order: Order, amount: Column
) -> DataFrame:
    """Range-partition and sort ``df``, adding the row count and total amount of all preceding partitions to each row.

    Range boundaries are sampled, so the partitioned data is staged to keep its two reads consistent. Only one row
    per partition is collected and broadcast, which is bounded by the number of shuffle partitions.
    """
    partitioned_df = stage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_slot": monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
            }
        )
    )
    totals_df = partitioned_df.groupBy("_range").agg(
        count("*").alias("_rows_before"), total(amount).alias("_amount_before")
    )
    partition_totals = sorted(totals_df.collect())
    offsets = zip(
        (partition_id for partition_id, _, _ in partition_totals),
        accumulate((row_count for _, row_count, _ in partition_totals), initial=0),
        accumulate(
            (partition_amount for _, _, partition_amount in partition_totals), initial=0
        ),
    )
    return partitioned_df.join(
        broadcast(literal_frame(df.sparkSession, offsets, totals_df.schema)), "_range"
    )
