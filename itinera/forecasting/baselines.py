"""Naive baseline forecasts (persistence and moving average) that every model should outperform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import array, col, lead, posexplode

from itinera.forecasting import splits
from itinera.forecasting.features import (
    ROW_KEY_COLUMNS,
    TARGET,
    filter_labelled_rows,
    add_series_window_columns,
    trailing_mean,
)
from itinera.forecasting.metrics import build_error_metrics
from itinera.forecasting.models import MOVING_AVERAGE, PERSISTENCE
from itinera.scale.frames import alias_columns
from itinera.scale.quantiles import fill_with_medians
from itinera.sources.storage import stage

BACKTEST_HORIZONS = 3
# The feature column that each baseline uses as its forecast.
_BASELINE_SOURCE_COLUMNS = {
    PERSISTENCE: "demand_index",
    MOVING_AVERAGE: "rolling_mean_3",
}


def add_baseline_forecasts(df: DataFrame) -> DataFrame:
    """Add both baseline forecast columns to a modelling dataset."""
    return df.withColumns(
        {
            model.column: col(feature)
            for model, feature in _BASELINE_SOURCE_COLUMNS.items()
        }
    )


def forecast_holdout_baselines(market_df: DataFrame) -> DataFrame:
    """Return both baseline forecasts for every holdout row, using only the cleaned market data."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            TARGET: lead("demand_index").over(window),
            "rolling_mean_3": trailing_mean(window),
        }

    imputed_df = fill_with_medians(
        stage(
            add_series_window_columns(
                market_df, build_window_columns, before=3, after=1
            )
        ),
        ["rolling_mean_3"],
    )
    holdout_df = splits.filter_holdout_rows(
        splits.add_holdout_split(filter_labelled_rows(imputed_df))
    )
    return add_baseline_forecasts(holdout_df).select(
        *ROW_KEY_COLUMNS,
        col(TARGET).alias("actual"),
        *(model.column for model in _BASELINE_SOURCE_COLUMNS),
    )


def rolling_backtest(
    market_df: DataFrame, horizons: int = BACKTEST_HORIZONS
) -> DataFrame:
    """Return error metrics for both baselines, forecasting 1 to ``horizons`` rows ahead from every historical period."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        future_demand = (
            lead("demand_index", horizon).over(window)
            for horizon in range(1, horizons + 1)
        )
        return {"later": array(*future_demand), "rolling_mean_3": trailing_mean(window)}

    predictions_df = (
        add_series_window_columns(
            market_df, build_window_columns, before=3, after=horizons
        )
        .select(
            "period",
            "later",
            *(
                col(feature).alias(model.name)
                for model, feature in _BASELINE_SOURCE_COLUMNS.items()
            ),
        )
        .unpivot(["period", "later"], None, "model", "prediction")
        .select(
            "period",
            "model",
            "prediction",
            posexplode("later").alias("offset", "actual"),
        )
        .dropna()
    )
    metrics = build_error_metrics(col("actual"), col("prediction"))
    return predictions_df.groupBy(
        "period", (col("offset") + 1).alias("horizon"), "model"
    ).agg(*alias_columns(metrics))
