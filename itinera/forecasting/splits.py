"""Chronological train/test splits. Forecasts are only evaluated on rows that come after their training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    when,
)

from itinera.functions.numeric import total
from itinera.scale.frames import alias_columns
from itinera.scale.joins import lookup_join
from itinera.scale.ordering import with_position

TRAIN, TEST = "train", "test"
TRAIN_SHARE = 0.8
TEST_MONTHS = 6
FOLDS = 5


class NotEnoughHistory(ValueError):
    """Raised when there is too little history for the requested split."""


def train_rows(df: DataFrame) -> DataFrame:
    """Return the training rows of a split dataset."""
    return df.filter(col("split") == TRAIN)


def filter_holdout_rows(df: DataFrame) -> DataFrame:
    """Return the test rows of a split dataset."""
    return df.filter(col("split") == TEST)


def add_holdout_split(df: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add a ``split`` column: train for the first ``train_share`` of the distinct periods, test for the rest.

    All countries share the same cutoff.
    """
    return _add_split_column(
        df, col("period") >= compute_holdout_cutoff(df, train_share)
    )


def compute_holdout_cutoff(df: DataFrame, train_share: float = TRAIN_SHARE) -> Column:
    """Return the first hold-out period as a date literal."""
    if not 0 < train_share < 1:
        raise ValueError("train_share must lie between 0 and 1")
    # Safe to collect: the number of distinct periods is bounded by the date range, not by the row count.
    periods = sort_array(collect_set("period"))
    cutoff_index = greatest(lit(1), floor(size(periods) * train_share)).cast("int")
    cutoff = df.agg(get(periods, cutoff_index).cast("string")).first()[0]
    if cutoff is None:
        raise NotEnoughHistory(
            "A chronological hold-out needs at least two periods that have a next value"
        )
    return lit(cutoff).cast("date")


def add_last_months_split(df: DataFrame, months: int = TEST_MONTHS) -> DataFrame:
    """Add a ``split`` column: test for the last ``months`` calendar months of the whole table, train for the rest."""
    cutoff = df.agg(add_months(F.max("month"), 1 - months).cast("string")).first()[0]
    return _add_split_column(df, col("month") >= lit(cutoff).cast("date"))


def count_rows_per_period(market_df: DataFrame) -> DataFrame:
    """Count the modelling ``rows`` per country and period, which are all market rows except each country's last.

    These counts are sufficient for split statistics and avoid a window over the unaggregated rows.
    """
    counts_df = market_df.groupBy("country", col("month").alias("period")).count()
    is_last = col("period") == F.max("period").over(Window.partitionBy("country"))
    return counts_df.select(
        "country", "period", (col("count") - is_last.cast("int")).alias("rows")
    ).filter("rows > 0")


def summarize_country_history(counts_df: DataFrame) -> DataFrame:
    """Aggregate split period counts per country: each split's row count and date range, and a duplicate-period flag."""
    split_conditions = {split: col("split") == split for split in (TRAIN, TEST)}
    return counts_df.groupBy("country").agg(
        *alias_columns(_build_split_aggregates(split_conditions)),
        (F.max("rows") > 1).alias("repeats_a_period"),
    )


def summarize_holdout(history_df: DataFrame) -> DataFrame:
    """Return a one-row summary of the train and test sets from the output of ``summarize_country_history``."""
    return history_df.agg(
        F.min("test_start").alias("cutoff"),
        F.min("train_start").alias("train_start"),
        F.max("train_end").alias("train_end"),
        F.min("test_start").alias("test_start"),
        F.max("test_end").alias("test_end"),
        F.sum("train_rows").alias("train_rows"),
        F.sum("test_rows").alias("test_rows"),
        count("train_start").alias("countries_train"),
        count("test_start").alias("countries_test"),
    )


def assign_folds(
    df: DataFrame, folds: int = FOLDS, whole_periods: bool = False
) -> DataFrame:
    """Add a ``fold`` column for expanding-window cross-validation: fold k tests on ``fold == k``, trains on ``fold < k``.

    Rows are split chronologically into ``folds + 1`` equal chunks, with the remainder added to the first. A boundary
    may fall inside a period; with ``whole_periods``, all rows of that period are assigned to the later chunk.
    """
    row_count = df.count()
    fold_size = row_count // (folds + 1)
    if fold_size == 0:
        raise NotEnoughHistory(
            f"{folds} chronological folds need at least {folds + 1} rows, not {row_count}"
        )
    fold = greatest(
        lit(0), floor((col("_place") - row_count) / fold_size) + folds + 1
    ).cast("int")
    folds_df = (
        with_position(df, ["period", "country", "time_index"], "_place")
        .withColumn("fold", fold)
        .drop("_place")
    )
    if not whole_periods:
        return folds_df
    return lookup_join(
        df, folds_df.groupBy("period").agg(F.max("fold").alias("fold")), ["period"]
    )


def summarize_folds(folds_df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Return each fold's train and test date ranges and row counts, and the country of its first test row."""
    counts_df = folds_df.groupBy("fold", "period").agg(
        count("*").alias("rows"), F.min("country").alias("country")
    )
    split_conditions = {
        TRAIN: col("part") < col("fold"),
        TEST: col("part") == col("fold"),
    }
    first_country = min_by(
        "country", when(split_conditions[TEST], col("period"))
    ).alias("first_test_country")
    # Each chunk is the test set of its own fold and training data for every later fold.
    fold_ids = sequence(greatest("part", lit(1)), lit(folds))
    exploded_df = counts_df.withColumnRenamed("fold", "part").withColumn(
        "fold", explode(fold_ids)
    )
    return exploded_df.groupBy("fold").agg(
        *alias_columns(_build_split_aggregates(split_conditions)), first_country
    )


def _add_split_column(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def _build_split_aggregates(split_conditions: dict[str, Column]) -> dict[str, Column]:
    """Build aggregate expressions over period counts: each split's first period, last period and row count."""
    period_bounds = {
        f"{split}_{bound}": agg_func(when(condition, col("period")))
        for split, condition in split_conditions.items()
        for bound, agg_func in (("start", F.min), ("end", F.max))
    }
    return period_bounds | {
        f"{split}_rows": total(when(condition, col("rows")))
        for split, condition in split_conditions.items()
    }
