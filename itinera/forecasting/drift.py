"""Feature drift between the training and holdout sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, try_divide, when

from itinera.forecasting.features import NUMERIC_FEATURES
from itinera.forecasting.splits import TEST, TRAIN
from itinera.scale.frames import literal_frame, materialize_report
from itinera.scale.ordering import with_running_total

# Round values to this many decimals so that floating-point noise in a mean is not reported as drift.
DECIMALS = 9


def compute_feature_drift(
    split_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return each feature's train and test counts and means, and the exact Kolmogorov-Smirnov statistic.

    Each distinct value changes the difference between the two empirical CDFs by some delta. When scaled by
    ``train_count * test_count``, the deltas are integers and sum to exactly 0 for each feature. A single running
    total across all features therefore gives every CDF difference, and no feature has to fit in a single task.
    """
    numeric_df = split_df.select(
        "split", *(col(name).cast("double") for name in features)
    )
    unpivoted_df = numeric_df.unpivot("split", None, "feature", "value").dropna()
    value_by_split = {
        split: when(col("split") == split, col("value")) for split in (TRAIN, TEST)
    }
    count_exprs = (
        count(value).alias(f"{split}_count") for split, value in value_by_split.items()
    )
    mean_exprs = (
        avg(value).alias(f"{split}_mean") for split, value in value_by_split.items()
    )
    split_stats_df = materialize_report(
        unpivoted_df.groupBy("feature").agg(*count_exprs, *mean_exprs)
    )

    value_count_exprs = (
        count(value).cast("decimal(19)").alias(split)
        for split, value in value_by_split.items()
    )
    value_counts_df = unpivoted_df.groupBy(
        "feature", F.round("value", DECIMALS).alias("level")
    ).agg(*value_count_exprs)
    delta = col(TRAIN) * col("test_count") - col(TEST) * col("train_count")
    deltas_df = value_counts_df.join(broadcast(split_stats_df), "feature").select(
        "feature", "level", delta.alias("step")
    )
    cdf_diff_df = with_running_total(deltas_df, ["feature", "level"], "step", "gap")
    max_diff_df = cdf_diff_df.groupBy("feature").agg(
        F.max(F.abs("gap")).cast("double").alias("widest")
    )

    return (
        literal_frame(
            split_df.sparkSession, ([name] for name in features), "feature string"
        )
        .join(split_stats_df.join(max_diff_df, "feature"), "feature", "left")
        .fillna({"train_count": 0, "test_count": 0})
        .withColumn(
            "drift",
            try_divide("widest", col("train_count").cast("double") * col("test_count")),
        )
        .drop("widest")
    )
