"""Feature engineering for the monthly demand time series.

A country's series is its cleaned market rows ordered by month, then ``row_seq``. Lags and rolling windows are based
on rows, not calendar months, and exclude the current row to prevent target leakage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    lit,
    max_by,
    month,
    months_between,
    quarter,
    sequence,
    stddev_samp,
    struct,
    trunc,
    when,
    year,
)

from itinera.forecasting import splits
from itinera.functions.numeric import total
from itinera.scale.joins import KeySkewStats, lookup_join
from itinera.scale.ordering import with_position
from itinera.scale.quantiles import fill_with_medians
from itinera.scale.windows import WindowColumns, with_sliding_window
from itinera.sources.storage import stage
from itinera.sources.tables import ROW_SEQ

TARGET = "target_next_period"
ROW_KEY_COLUMNS = ("country", "time_index", "period")

LAGS = (1, 2, 3, 7, 14, 30)
# The aggregate function and window sizes (in preceding rows) for each rolling statistic.
ROLLING_STATS = {
    "mean": (avg, (3, 7, 14, 30)),
    "std": (stddev_samp, (7, 30)),
    "min": (F.min, (30,)),
    "max": (F.max, (30,)),
}
_MAX_LOOKBACK = max(
    *LAGS,
    *(size for _, window_sizes in ROLLING_STATS.values() for size in window_sizes),
)

_CONTEXT_FEATURES = (
    "attractiveness",
    "cost",
    "rating",
    "sentiment_score",
    "weather_score",
    "campaign_budget",
)
COUNTRY_FEATURES = ("visitors", *_CONTEXT_FEATURES, "marketing_priority")
HISTORY_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    *(
        f"rolling_{name}_{size}"
        for name, (_, window_sizes) in ROLLING_STATS.items()
        for size in window_sizes
    ),
)
_IMPUTABLE_FEATURES = (*COUNTRY_FEATURES, *HISTORY_FEATURES)
CALENDAR_FEATURES = {
    "month": month,
    "month_num": month,
    "quarter": quarter,
    "year": year,
}
NUMERIC_FEATURES = (
    *COUNTRY_FEATURES,
    "market_signal",
    *HISTORY_FEATURES,
    *CALENDAR_FEATURES,
    "time_index",
)
# Exogenous regressors available to the per-country models.
EXOGENOUS_FEATURES = ("market_signal", *_CONTEXT_FEATURES)
# Features for the short suite, which predicts each month from the preceding months.
SHORT_SUITE_FEATURES = (
    "country_code",
    "month_num",
    "year",
    "time_index",
    "lag_1",
    "lag_3",
    "ma_3",
)


def add_series_window_columns(
    market_df: DataFrame,
    build_window_columns: WindowColumns,
    before: int = 0,
    after: int = 0,
    sizes: KeySkewStats | None = None,
) -> DataFrame:
    """Rename ``month`` to ``period``, then add ``time_index`` and window columns within the given row bounds.

    Unless ``sizes`` is provided, rows are first counted per country, so ``market_df`` should be materialized.
    """
    series_df = market_df.withColumnRenamed("month", "period")
    order_cols = ["period", ROW_SEQ]
    return with_sliding_window(
        series_df,
        "country",
        order_cols,
        build_window_columns,
        index="time_index",
        before=before,
        after=after,
        sizes=sizes,
    )


def trailing_mean(window: WindowSpec, window_size: int = 3) -> Column:
    """Return the mean demand over up to ``window_size`` preceding rows, excluding the current row."""
    return avg("demand_index").over(window.rowsBetween(-window_size, -1))


def build_demand_window_features(
    market_df: DataFrame, sizes: KeySkewStats | None = None
) -> DataFrame:
    """Compute lags, rolling statistics and the target (the next row's demand) for every market row."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        lag_cols = {
            f"lag_{lag}": F.lag("demand_index", lag).over(window) for lag in LAGS
        }
        rolling_cols = {
            f"rolling_{name}_{size}": agg_fn("demand_index").over(
                window.rowsBetween(-size, -1)
            )
            for name, (agg_fn, window_sizes) in ROLLING_STATS.items()
            for size in window_sizes
        }
        return {TARGET: lead("demand_index").over(window), **lag_cols, **rolling_cols}

    windowed_df = add_series_window_columns(
        market_df, build_window_columns, before=_MAX_LOOKBACK, after=1, sizes=sizes
    )
    return windowed_df.select(
        *ROW_KEY_COLUMNS, "demand_index", TARGET, *HISTORY_FEATURES
    )


def build_series_dataset(market_df: DataFrame) -> DataFrame:
    """Build a modelling dataset that does not depend on the gold table: demand, its first lag and the target."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "lag_1": F.lag("demand_index").over(window),
            TARGET: lead("demand_index").over(window),
        }

    labelled_df = filter_labelled_rows(
        add_series_window_columns(market_df, build_window_columns, before=1, after=1)
    )
    return stage(
        labelled_df.select(
            *ROW_KEY_COLUMNS,
            col("demand_index").alias("market_signal"),
            "lag_1",
            TARGET,
        )
    )


def build_country_features(gold_df: DataFrame) -> DataFrame:
    """Aggregate destinations into static country-level features (totals and means)."""
    mean_exprs = [
        avg(name).alias(name)
        for name in ("attractiveness", "cost", "rating", "sentiment_score")
    ]
    return (
        gold_df.dropna(subset="country")
        .groupBy("country")
        .agg(
            total("visitors").alias("visitors"),
            *mean_exprs,
            avg("weather_penalty").alias("weather_score"),
            total("historical_budget").alias("campaign_budget"),
            avg("marketing_priority").alias("marketing_priority"),
        )
    )


def feature_rows(
    market_df: DataFrame, country_features_df: DataFrame, train_medians: bool = False
) -> DataFrame:
    """Build all numeric features for every market row. Each country's last row has no target and is the one to forecast.

    Missing values are imputed with the median over all rows. With ``train_medians``, the medians are computed from
    the training periods only, so that imputation does not leak holdout data into the models.
    """
    return impute_missing_features(
        build_unimputed_features(market_df, country_features_df), train_medians
    )


def build_unimputed_features(
    market_df: DataFrame, country_features_df: DataFrame
) -> DataFrame:
    """Build and materialize the same features as ``feature_rows``, without imputing missing values."""
    skew_stats = KeySkewStats.counted(market_df, ["country"])
    joined_df = lookup_join(
        build_demand_window_features(market_df, skew_stats),
        country_features_df,
        ["country"],
        sizes=skew_stats,
    ).withColumns(
        {"market_signal": col("demand_index")}
        | {
            name: date_part_fn("period")
            for name, date_part_fn in CALENDAR_FEATURES.items()
        }
    )
    return stage(
        joined_df.select(
            *ROW_KEY_COLUMNS,
            "demand_index",
            TARGET,
            "market_signal",
            *_IMPUTABLE_FEATURES,
            *CALENDAR_FEATURES,
        )
    )


def impute_missing_features(df: DataFrame, train_medians: bool = False) -> DataFrame:
    """Impute missing values in the output of ``build_unimputed_features`` with medians, as in ``feature_rows``."""
    fit_df = (
        splits.train_rows(splits.add_holdout_split(filter_labelled_rows(df)))
        if train_medians
        else df
    )
    return fill_with_medians(df, _IMPUTABLE_FEATURES, fit_df)


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null target."""
    return df.filter(isnotnull(TARGET))


def build_modeling_rows(gold_df: DataFrame, market_df: DataFrame) -> DataFrame:
    """Build labelled feature rows from the cleaned market data and the gold table's country features."""
    return filter_labelled_rows(
        feature_rows(market_df, build_country_features(gold_df))
    )


def build_country_codes(df: DataFrame, output_col: str = "country_code") -> DataFrame:
    """Assign each distinct country in ``df`` a 0-based integer code, in code point order."""
    indexed_df = with_position(df.select("country").distinct(), ["country"], output_col)
    return indexed_df.withColumn(output_col, col(output_col).cast("int"))


def build_short_suite_features(
    market_df: DataFrame, country_codes_df: DataFrame, sizes: KeySkewStats | None = None
) -> DataFrame:
    """Build the short suite's features for every market row except the first of each country."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        previous_demand = F.lag("demand_index").over(window)
        return {
            "lag_1": previous_demand,
            "lag_3": coalesce(F.lag("demand_index", 3).over(window), previous_demand),
            "ma_3": trailing_mean(window),
        }

    sizes = sizes or KeySkewStats.counted(market_df, ["country"])
    windowed_df = add_series_window_columns(
        market_df, build_window_columns, before=3, sizes=sizes
    ).filter(col("time_index") > 0)
    return stage(
        lookup_join(windowed_df, country_codes_df, ["country"], sizes=sizes).select(
            "country",
            "time_index",
            col("period").alias("month"),
            "demand_index",
            month("period").alias("month_num"),
            year("period").alias("year"),
            "lag_1",
            "lag_3",
            "ma_3",
            "country_code",
        )
    )


def build_short_suite_dataset(market_df: DataFrame) -> DataFrame:
    """Build the short suite's features and assign the last months to the holdout set."""
    return splits.add_last_months_split(
        build_short_suite_features(market_df, build_country_codes(market_df))
    )


def resample_monthly(split_df: DataFrame) -> DataFrame:
    """Resample each country and split to a monthly frequency, forward-filling exogenous features for missing months.

    Rows are first deduplicated to one per month, so the gap-detection window is bounded by the number of months.
    """
    latest_values = max_by(struct(TARGET, *EXOGENOUS_FEATURES), "time_index").alias(
        "values"
    )
    monthly_df = split_df.groupBy(
        "country", "split", trunc("period", "month").alias("start")
    ).agg(latest_values)
    next_start = lead("start").over(
        Window.partitionBy("country", "split").orderBy("start")
    )
    intervals_df = monthly_df.withColumn(
        "length", coalesce(months_between(next_start, "start").cast("int"), lit(1))
    )
    is_observed = col("offset") == 0
    return intervals_df.withColumn(
        "offset", explode(sequence(lit(0), col("length") - 1))
    ).select(
        "country",
        "split",
        add_months("start", "offset").alias("period"),
        is_observed.alias("observed"),
        when(is_observed, col(f"values.{TARGET}")).alias(TARGET),
        *(f"values.{name}" for name in EXOGENOUS_FEATURES),
    )
