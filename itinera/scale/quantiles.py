"""Exact quantiles without collecting or globally sorting a column.

Spark's ``percentile`` merges all distinct values of a column in one task. This module uses iterative histogram
refinement instead: each pass bins the values of an interval and keeps only the bins that contain a target rank.
All columns share each pass, tasks shuffle bin counts rather than rows, and a few passes suffice for any data size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
    width_bucket,
)

from itinera.scale.frames import literal_frame, long_values
from itinera.scale.histograms import SortedColumns, BinRange
from itinera.session import max_group_rows

_NUM_BINS = 4096
# Up to this many values are counted in long format (one row per value), which avoids starting Python tasks.
_FEW_VALUES = 1_000_000
# A search interval [low, high] of a column: its value count, the count of smaller values, and its target ranks.
_INTERVAL_SCHEMA = "column_name string, low double, high double, size bigint, below bigint, wanted array<bigint>"


def column_extents(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per non-empty column with its min, max, count, mean and sample standard deviation."""
    return (
        long_values(rows, columns)
        .groupBy("column_name")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("size"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
        )
    )


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    extents: DataFrame | None = None,
    ordered: SortedColumns | None = None,
) -> dict[str, list[float | None]]:
    """Return each column's quantiles, linearly interpolated at rank ``p * (n - 1)``; None for an empty column.

    Pass the result of ``column_extents`` as ``extents`` to skip the first pass. Callers that compute further
    histograms can pass their sorted columns as ``ordered``, so that the data is sorted only once.
    """
    if extents is None and ordered:
        extents = ordered.histograms(
            {name: [BinRange(0, -math.inf, math.inf)] for name in columns}
        )
    if extents is None:
        ranges = _collect_column_ranges(rows, columns)
    else:
        ranges = extents.select("column_name", "low", "high", "size").collect()
    is_small = sum(size for *_, size in ranges) <= _FEW_VALUES
    max_rows = max_group_rows(rows.sparkSession)
    ranks = {
        name: [p * (size - 1) for p in probabilities] for name, _, _, size in ranges
    }
    intervals = [
        (name, low, high, size, 0, _bracketing_indices(ranks[name]))
        for name, low, high, size in ranges
    ]

    resolved: dict[tuple[str, int], float] = {}
    with nullcontext(ordered) if ordered else SortedColumns(rows, columns) as values:
        while intervals:
            counts = (
                _count_bins_by_row(rows, intervals)
                if is_small
                else _count_bins_by_column(values, intervals, max_rows)
            )
            narrowed = _narrow_intervals(counts, intervals)
            resolved |= {
                (row.column_name, rank): row.low
                for row in narrowed
                if row.low == row.high
                for rank in row.wanted
            }
            intervals = [row for row in narrowed if row.low < row.high]

    def interpolate(name: str, rank: float) -> float:
        lower = resolved[name, math.floor(rank)]
        upper = resolved[name, math.ceil(rank)]
        return lower if lower == upper else lower * (1 - rank % 1) + upper * (rank % 1)

    return {
        name: (
            [interpolate(name, rank) for rank in ranks[name]]
            if name in ranks
            else [None] * len(probabilities)
        )
        for name in columns
    }


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's median: the mean of the two middle values for an even count, None for an empty column."""
    return {
        name: median
        for name, (median,) in exact_quantiles(rows, columns, [0.5]).items()
    }


def fill_with_medians(
    rows: DataFrame, columns: Sequence[str], learn_from: DataFrame | None = None
) -> DataFrame:
    """Impute nulls in each column with its median in ``learn_from``, which defaults to ``rows``."""
    medians = exact_medians(rows if learn_from is None else learn_from, columns)
    return rows.withColumns(
        {name: coalesce(name, lit(median)) for name, median in medians.items()}
    )


def _collect_column_ranges(
    rows: DataFrame, columns: Sequence[str]
) -> list[tuple[str, float, float, int]]:
    """Collect ``(name, min, max, count)`` for each non-empty column."""
    numeric_df = rows.selectExpr(
        *(f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in columns)
    )
    stats = numeric_df.selectExpr(
        *(f"struct(min(`{name}`), max(`{name}`), count(`{name}`))" for name in columns)
    ).first()
    return [
        (name, low, high, size)
        for name, (low, high, size) in zip(columns, stats)
        if size
    ]


def _bracketing_indices(ranks: Sequence[float]) -> list[int]:
    return sorted(
        {round_fn(rank) for rank in ranks for round_fn in (math.floor, math.ceil)}
    )


def _join_intervals(values: DataFrame, intervals: Sequence[Sequence]) -> DataFrame:
    """Range-join values to their containing intervals, using a grid cell as a join key to limit comparisons."""
    spark = values.sparkSession
    endpoints: dict[str, list[float]] = {}
    for name, low, high, *_ in intervals:
        endpoints.setdefault(name, []).extend(filter(math.isfinite, (low, high)))
    grid_ranges = [
        (name, min(points, default=0.0), max(points, default=0.0))
        for name, points in endpoints.items()
    ]
    grids_df = broadcast(
        literal_frame(
            spark, grid_ranges, "column_name string, start double, stop double"
        )
    )

    def grid_cell(col_name: str) -> Column:
        # Halve the operands so that the subtraction cannot overflow.
        start = col("start") / 2
        stop = col("stop") / 2
        clamped = greatest("start", least(col_name, "stop")) / 2
        return coalesce(
            floor(try_divide(clamped - start, stop - start) * _NUM_BINS), lit(0)
        )

    intervals_df = literal_frame(spark, intervals, _INTERVAL_SCHEMA).join(
        grids_df, "column_name"
    )
    cells = explode(sequence(grid_cell("low"), grid_cell("high"))).alias("cell")
    cells_df = broadcast(
        intervals_df.select("column_name", "low", "high", "size", "below", cells)
    )
    keyed_df = values.join(grids_df, "column_name").withColumn(
        "cell", grid_cell("value")
    )
    return keyed_df.join(cells_df, ["column_name", "cell"]).filter(
        col("value").between(col("low"), col("high"))
    )


def _count_bins_by_row(rows: DataFrame, intervals: Sequence[Sequence]) -> DataFrame:
    """Bin the values of each interval and return the min, max and count per bin."""
    value, low, high, size = map(col, ("value", "low", "high", "size"))
    # Small intervals get one bin per distinct value. Endpoints always get their own, so every pass makes progress.
    needs_own_bin = (size <= max_group_rows(rows.sparkSession)) | value.isin(low, high)
    return (
        _join_intervals(
            long_values(rows, sorted({name for name, *_ in intervals})), intervals
        )
        .groupBy(
            "column_name",
            "below",
            when(needs_own_bin, value).alias("own_value"),
            when(~needs_own_bin, width_bucket(value, low, high, _NUM_BINS)).alias(
                "bin"
            ),
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count("*").alias("size"),
        )
    )


def _count_bins_by_column(
    values: SortedColumns, intervals: Sequence[Sequence], max_rows: int
) -> DataFrame:
    """Like ``_count_bins_by_row``, but for large inputs."""
    bin_ranges: dict[str, list[BinRange]] = {}
    for name, low, high, size, below, _ in intervals:
        bin_ranges.setdefault(name, []).append(
            BinRange(below, low, high, _NUM_BINS if size > max_rows else None)
        )
    return values.histograms(bin_ranges).withColumnRenamed("label", "below")


def _narrow_intervals(bins: DataFrame, intervals: Sequence[Sequence]) -> list[Row]:
    """Run one refinement pass: collect the bins that contain a target rank, so at most one row per rank."""
    low, high, size, below = map(col, ("low", "high", "size", "below"))
    intervals_df = literal_frame(bins.sparkSession, intervals, _INTERVAL_SCHEMA)
    window = Window.partitionBy("column_name", "below").orderBy(low)
    running_count = F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0))
    total_count = F.sum(size).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Bucket the ranks of each interval so that bins can be matched to target ranks with an equi-join.
    ranked_df = bins.withColumns(
        {"first": below + running_count - size, "step": ceil(total_count / _NUM_BINS)}
    )
    targets_df = intervals_df.select(
        "column_name",
        below,
        ceil(size / _NUM_BINS).alias("step"),
        explode("wanted").alias("at"),
    )
    targets_df = targets_df.withColumn("stretch", expr("at div step"))
    return (
        ranked_df.withColumn(
            "stretch",
            explode(expr("sequence(first div step, (first + size - 1) div step)")),
        )
        .join(broadcast(targets_df), ["column_name", "below", "stretch"])
        .filter(col("at").between(col("first"), col("first") + size - 1))
        .groupBy("column_name", below, low, high, size, "first")
        .agg(collect_list("at").alias("wanted"))
        .select("column_name", low, high, size, col("first").alias("below"), "wanted")
        .collect()
    )
