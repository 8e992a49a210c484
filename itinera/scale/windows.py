"""Sliding windows over keyed series of any length."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, row_number, sequence

from itinera.scale.joins import KeySkewStats
from itinera.scale.ordering import with_position
from itinera.session import max_group_rows

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

# Blocks are hash-partitioned, so many small blocks balance better than a few large ones.
_BLOCKS_PER_TASK = 16


def with_sliding_window(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    build_columns: WindowColumns,
    *,
    index: str,
    before: int,
    after: int,
    sizes: KeySkewStats | None = None,
) -> DataFrame:
    """Add ``index``, each row's zero-based position in its series, and the window columns from ``build_columns``.

    ``build_columns`` receives the window spec of the series and may look at most ``before`` rows back and ``after``
    rows ahead. ``key`` must not be null. If ``sizes`` reports no hot keys, this is a plain window with one shuffle.
    Otherwise the rows are split into blocks that overlap by the lookback and lookahead, which gives the same result.
    """
    if (sizes or KeySkewStats.counted(df, [key])).hot is None:
        window = Window.partitionBy(key).orderBy(*order_by)
        return df.withColumns(
            {index: row_number().over(window) - 1, **build_columns(window)}
        )

    block_size = max(
        max_group_rows(df.sparkSession) // _BLOCKS_PER_TASK, before + after + 1
    )

    def block_id(position: Column) -> Column:
        return floor(position / block_size)

    position = col("_place")
    indexed_df = with_position(df, [key, *order_by], "_place")
    # Assign each row to its own block, and replicate it to every block whose window frames include it.
    replicated_df = indexed_df.withColumn(
        "_block",
        explode(sequence(block_id(position - after), block_id(position + before))),
    )
    bounds_df = indexed_df.groupBy(key).agg(
        F.min(position).alias("_first"), F.max(position).alias("_last")
    )
    blocks_df = bounds_df.withColumn(
        "_block", explode(sequence(block_id(col("_first")), block_id(col("_last"))))
    )
    new_columns = {
        index: (position - col("_first")).cast("int"),
        **build_columns(Window.partitionBy(key, "_block").orderBy(position)),
    }
    return (
        replicated_df.join(blocks_df, [key, "_block"])
        .withColumns(new_columns)
        .filter(col("_block") == block_id(position))
        .select(*df.columns, *new_columns)
    )
