"""Feature standardisation for models that need it. All statistics are computed from the training set only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when

from itinera.forecasting.features import NUMERIC_FEATURES, build_country_codes
from itinera.forecasting.splits import train_rows
from itinera.scale.frames import long_values
from itinera.scale.joins import lookup_join
from itinera.scale.quantiles import fill_with_medians


def scale_features(
    dataset: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return each row of the split dataset with a z-score per feature and ``country_slot``, its one-hot index.

    Nulls are first imputed with the training median. Countries not seen in training get a null index. The index is
    used instead of a one-hot vector because the number of countries, and so the vector size, grows with the data.
    """
    row_count, *non_null_counts = dataset.selectExpr(
        "count(*)", *(f"count({name})" for name in features)
    ).first()
    features_to_impute = [
        name
        for name, non_null_count in zip(features, non_null_counts)
        if 0 < non_null_count < row_count
    ]
    if features_to_impute:
        dataset = fill_with_medians(
            dataset, features_to_impute, learn_from=train_rows(dataset)
        )

    train_df = train_rows(dataset)
    stats = compute_scaling_stats(train_df, features)

    def z_score(name: str) -> Column:
        mean, stddev = stats[name]
        return ((col(name) - lit(mean)) / stddev).alias(f"z_{name}")

    encoded_df = lookup_join(
        dataset, build_country_codes(train_df, "country_slot"), ["country"]
    )
    return encoded_df.select(
        "country", "time_index", "split", "country_slot", *map(z_score, features)
    )


def compute_scaling_stats(
    df: DataFrame, features: Sequence[str]
) -> dict[str, Sequence[float | None]]:
    """Return each feature's mean and population standard deviation.

    A constant feature gets a standard deviation of 1, and a feature with no values gets a mean of None.
    """
    is_constant = F.min("value") == F.max("value")
    mean = when(is_constant, F.min("value")).otherwise(avg("value"))
    stddev = when(is_constant, 1.0).otherwise(stddev_pop("value"))
    stats = dict(
        long_values(df, features)
        .groupBy("column_name")
        .agg(array(mean, stddev))
        .collect()
    )
    return {name: stats.get(name, (None, 1.0)) for name in features}
