"""Statistics for exploratory charts: summaries, correlations, histograms, box plots, densities and samples."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    explode,
    floor,
    least,
    lit,
    percentile_approx,
    sequence,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from itinera.functions.convert import finite
from itinera.functions.numeric import clip, has_variation
from itinera.scale.frames import (
    literal_frame,
    long_values,
    materialize_report,
    union_by_name,
    summary_rows,
)
from itinera.scale.quantiles import column_extents, exact_quantiles
from itinera.sources.tables import ROW_SEQ

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
HISTOGRAM_BINS = 20
DENSITY_POINTS = 200
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42

# Whiskers extend at most this many interquartile ranges beyond Q1 and Q3.
_WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9
# Approximate quartiles have a relative rank error of at most 1/2000.
_SKETCH_ACCURACY = 2000
# Binning values at 1/64 of the bandwidth and truncating the kernel at 10 bandwidths keeps the error under 0.2%.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 10


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding the row sequence column."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name != ROW_SEQ
    ]


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    extents = materialize_report(column_extents(df, columns))
    stats_df = (
        _compute_quartiles(df, columns, extents)
        .join(extents, "column_name", "left")
        .fillna({"size": 0})
    )
    summary_df = stats_df.select(
        "column_name", "size", "mean", "std", "low", *QUARTILES, "high"
    )
    return summary_df.withColumnsRenamed(
        {"size": "value_count", "low": "min_value", "high": "max_value"}
    )


def estimated_quartiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact count, min and max and approximate quartiles of each table's numeric columns in one pass."""

    def build_summary_exprs(dataset: str, column_name: str) -> dict:
        value = col(column_name).cast("double")
        quartiles = percentile_approx(value, list(QUARTILES.values()), _SKETCH_ACCURACY)
        return {
            "dataset": dataset,
            "column_name": column_name,
            "value_count": count(value),
            "min_value": F.min(value),
            **{label: quartiles[index] for index, label in enumerate(QUARTILES)},
            "max_value": F.max(value),
        }

    return union_by_name(
        summary_rows(
            df, (build_summary_exprs(dataset, name) for name in numeric_columns(df))
        )
        for dataset, df in tables.items()
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair in one scan, using rows where both values are non-null.

    The correlation is null if either column is constant; Spark's ``corr`` would raise a division-by-zero error.
    """
    pair_exprs = [
        f"'{x}', '{y}', double(`{x}`), double(`{y}`)"
        for x, y in combinations_with_replacement(columns, 2)
    ]
    pairs_df = df.selectExpr(
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (first, second, x, y)"
    ).dropna()
    coefficient = try_divide(
        covar_pop("x", "y"), finite(stddev_pop("x") * stddev_pop("y"))
    )
    correlations_df = pairs_df.groupBy("first", "second").agg(
        count("*").alias("n_pairs"),
        when(has_variation("x") & has_variation("y"), clip(coefficient, -1, 1)).alias(
            "correlation"
        ),
    )
    matrix_entries = [
        (x, y, *sorted((x, y), key=columns.index)) for x in columns for y in columns
    ]
    matrix_df = literal_frame(
        df.sparkSession,
        matrix_entries,
        "column_x string, column_y string, first string, second string",
    )
    return (
        matrix_df.join(correlations_df, ["first", "second"], "left")
        .drop("first", "second")
        .fillna({"n_pairs": 0})
    )


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact quartiles, whiskers (min and max within the IQR fences) and outlier counts."""
    quartiles = _compute_quartiles(df, columns)
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_low_outlier = value < q1 - _WHISKER_IQR_MULTIPLIER * (q3 - q1) - _FENCE_TOLERANCE
    is_high_outlier = (
        value > q3 + _WHISKER_IQR_MULTIPLIER * (q3 - q1) + _FENCE_TOLERANCE
    )
    inlier_value = when(~is_low_outlier & ~is_high_outlier, value)
    whiskers_df = (
        _join_column_stats(df, columns, quartiles)
        .groupBy("column_name")
        .agg(
            F.min(inlier_value).alias("lower_whisker"),
            F.max(inlier_value).alias("upper_whisker"),
            count_if(is_low_outlier).alias("low_outliers"),
            count_if(is_high_outlier).alias("high_outliers"),
        )
    )
    return quartiles.join(whiskers_df, "column_name", "left").fillna(
        {"low_outliers": 0, "high_outliers": 0}
    )


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each column's values in equal-width bins between its min and max. A constant column has a single bin."""
    bin_counts = _count_in_bins(
        df,
        columns,
        bins,
        lambda value: coalesce(_scaled_bin_index(value, bins), lit(0)),
    )
    return bin_counts.filter((col("low") < col("high")) | (col("bin") == 0)).drop(
        "low", "high"
    )


def fixed_bin_histogram(
    df: DataFrame, column: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram that always has ``bins`` bins, with counts that match the reported edges exactly.

    Bins are half-open intervals ``[lower_edge, upper_edge)``; the last bin also includes the maximum.
    """

    def assign_bin(value: Column) -> Column:
        approx_bin = _scaled_bin_index(value, bins)
        return (
            when(value == col("high"), bins - 1)
            .when(value < _bin_edge(approx_bin, bins), approx_bin - 1)
            .when(
                (value >= _bin_edge(approx_bin + 1, bins)) & (approx_bin < bins - 1),
                approx_bin + 1,
            )
            .otherwise(approx_bin)
        )

    return _count_in_bins(df, [column], bins, assign_bin).drop(
        "column_name", "low", "high"
    )


def kernel_densities(
    df: DataFrame, columns: Sequence[str], num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth for each non-constant column.

    The density is evaluated on an evenly spaced grid between the column's min and max. Values are pre-aggregated
    into narrow cells, and each cell contributes only to the grid points within the kernel radius.
    """
    low = col("low")
    high = col("high")
    bandwidth = col("bandwidth")
    centre = col("centre")
    non_constant_extents = materialize_report(column_extents(df, columns)).filter(
        low < high
    )
    extents = non_constant_extents.withColumn(
        "bandwidth", col("std") * F.pow("size", -0.2)
    )
    cells_df = (
        _join_column_stats(df, columns, extents)
        .groupBy(
            "column_name",
            floor((col("value") - low) / bandwidth * _CELLS_PER_BANDWIDTH).alias(
                "cell"
            ),
        )
        .agg(avg("value").alias("centre"), count("*").alias("weight"))
        .join(broadcast(extents), "column_name")
    )

    def to_grid_index(position: Column) -> Column:
        return clip(
            (position - low) / (high - low) * (num_points - 1), 0, num_points - 1
        ).cast("int")

    x = low + col("grid_index") * (high - low) / (num_points - 1)
    radius = _KERNEL_RADIUS * bandwidth
    kernel = exp(-0.5 * F.pow((x - centre) / bandwidth, 2)) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    density_df = (
        cells_df.withColumn(
            "grid_index",
            explode(
                sequence(to_grid_index(centre - radius), to_grid_index(centre + radius))
            ),
        )
        .groupBy("column_name", "grid_index")
        .agg(F.sum(kernel * col("weight") / col("size")).alias("density"))
    )
    grid_df = extents.withColumn(
        "grid_index", explode(sequence(lit(0), lit(num_points - 1)))
    )
    filled_df = grid_df.join(density_df, ["column_name", "grid_index"], "left").fillna(
        {"density": 0.0}
    )
    return filled_df.select(
        "column_name", "grid_index", x.alias("x"), "bandwidth", "density"
    )


def deterministic_sample(
    df: DataFrame,
    key_columns: Sequence[str],
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample ``size`` rows uniformly by the lowest hash of their unique key, regardless of partitioning or order."""
    return df.orderBy(xxhash64(lit(seed), *key_columns), *key_columns).limit(size)


def _compute_quartiles(
    df: DataFrame, columns: Sequence[str], extents: DataFrame | None = None
) -> DataFrame:
    quartiles_by_column = exact_quantiles(
        df, columns, list(QUARTILES.values()), extents
    )
    schema = "column_name string, q1 double, median double, q3 double"
    return literal_frame(
        df.sparkSession,
        ((name, *quartiles) for name, quartiles in quartiles_by_column.items()),
        schema,
    )


def _join_column_stats(
    df: DataFrame, columns: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    """Unpivot ``columns`` and broadcast-join the values to ``stats_df``, which has one row per column."""
    return long_values(df, columns).join(broadcast(stats_df), "column_name")


def _scaled_bin_index(value: Column, bins: int) -> Column:
    low, high = col("low"), col("high")
    return when(
        low < high, least(floor(bins * (value - low) / (high - low)), lit(bins - 1))
    )


def _bin_edge(bin_index: Column, bins: int) -> Column:
    return col("low") + bin_index * (col("high") - col("low")) / bins


def _count_in_bins(
    df: DataFrame,
    columns: Sequence[str],
    bins: int,
    assign_bin: Callable[[Column], Column],
) -> DataFrame:
    extents = materialize_report(column_extents(df, columns))
    counts = (
        _join_column_stats(df, columns, extents)
        .groupBy("column_name", assign_bin(col("value")).alias("bin"))
        .count()
    )
    all_bins = extents.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return all_bins.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "low",
        "high",
        "bin",
        _bin_edge(col("bin"), bins).alias("lower_edge"),
        _bin_edge(col("bin") + 1, bins).alias("upper_edge"),
        coalesce("count", lit(0)).alias("value_count"),
    )
