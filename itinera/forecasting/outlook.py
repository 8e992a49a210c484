"""Forecasts for periods after the last observation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    arrays_zip,
    coalesce,
    col,
    element_at,
    isnull,
    least,
    lit,
    month,
    posexplode,
    size,
    try_element_at,
    year,
)

from itinera.forecasting.features import (
    SHORT_SUITE_FEATURES,
    TARGET,
    build_country_codes,
    build_short_suite_features,
)
from itinera.forecasting.models import BOOSTING
from itinera.forecasting.trees import (
    BoostingSettings,
    TreeForecaster,
    TreeModel,
    add_tree_predictions,
    fit_trees,
)
from itinera.functions.numeric import array_mean
from itinera.operators.signals import recent_demand
from itinera.scale.joins import KeySkewStats
from itinera.session import run_concurrently
from itinera.sources.storage import stage

MONTHS_PER_QUARTER = 3
# Lookback window of the short-suite features, in rows.
_LOOKBACK_MONTHS = 3


def forecast_next_month(
    forecaster: TreeForecaster, features_df: DataFrame
) -> DataFrame:
    """Forecast the next month for each country from its latest row, whose target is still null."""
    return forecaster.predict(features_df.filter(isnull(TARGET)), "prediction").select(
        "country",
        "period",
        add_months("period", 1).alias("forecast_month"),
        "market_signal",
        lit(forecaster.model.name).alias("model"),
        "prediction",
    )


def forecast_recursively(
    market_df: DataFrame, settings: BoostingSettings, months: int = MONTHS_PER_QUARTER
) -> DataFrame:
    """Recursively forecast each country's next ``months`` with persistence, moving average and gradient boosting.

    Each forecast is an input to the next step. Each country is a single row with arrays of its recent values, so all
    steps run in one pass without a shuffle.
    """

    def fit_boosting_model() -> tuple[TreeModel, DataFrame]:
        counts_df = stage(market_df.groupBy("country").count())
        codes_df = build_country_codes(counts_df)
        train_df = build_short_suite_features(
            market_df, codes_df, KeySkewStats(counts_df, ["country"])
        )
        fitted_models = fit_trees(
            train_df, SHORT_SUITE_FEATURES, "demand_index", {BOOSTING: settings}
        )
        return fitted_models[BOOSTING], counts_df.join(codes_df, "country")

    results = run_concurrently(
        market_df.sparkSession,
        {
            "fit": fit_boosting_model,
            "recent": lambda: stage(recent_demand(market_df, _LOOKBACK_MONTHS)),
        },
    )
    boosting_model, countries_df = results["fit"]
    series_df = results["recent"].join(countries_df, "country")
    forecast_df = series_df.withColumns(
        {
            "last_month": element_at("recent.month", -1),
            "averaged": col("recent.demand_index"),
            "boosted": col("recent.demand_index"),
        }
    )
    for step in range(1, months + 1):
        forecast_month = add_months("last_month", step)
        prev_value = element_at("boosted", -1)
        feature_exprs = {
            "month_num": month(forecast_month),
            "year": year(forecast_month),
            "time_index": col("count") + step - 1,
            "lag_1": prev_value,
            "lag_3": coalesce(try_element_at("boosted", lit(-3)), prev_value),
            "ma_3": _moving_average("boosted"),
        }
        series_updates = {
            "boosted": array_append("boosted", col("forecast")),
            "averaged": array_append("averaged", _moving_average("averaged")),
        }
        forecast_df = (
            add_tree_predictions(
                boosting_model, forecast_df.withColumns(feature_exprs), "forecast"
            )
            .withColumns(series_updates)
            .drop("forecast")
        )

    forecasts = F.slice(arrays_zip("averaged", "boosted"), -months, months)
    return forecast_df.select(
        "*", posexplode(forecasts).alias("offset", "forecast")
    ).select(
        "country",
        (col("offset") + 1).alias("step"),
        add_months("last_month", col("offset") + 1).alias("forecast_month"),
        element_at("recent.demand_index", -1).alias("persistence"),
        col("forecast.averaged").alias("moving_average"),
        "forecast.boosted",
    )


def _moving_average(array_col: str) -> Column:
    return array_mean(
        F.slice(
            array_col, -least(size(array_col), lit(_LOOKBACK_MONTHS)), _LOOKBACK_MONTHS
        )
    )
