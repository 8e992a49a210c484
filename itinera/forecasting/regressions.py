"""Two simple per-country models whose least-squares fits are computed with aggregate functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    lit,
    log,
    max_by,
    regr_intercept,
    regr_slope,
    when,
)

from itinera.forecasting.features import ROW_KEY_COLUMNS, TARGET
from itinera.forecasting.limitations import MIN_TRAIN_ROWS
from itinera.forecasting.splits import filter_holdout_rows, train_rows
from itinera.functions.numeric import has_variation
from itinera.scale.joins import lookup_join

# Differences whose range is below this tolerance are treated as constant.
_MIN_SPAN = 1e-9
# A coefficient this close to 1 is treated as a unit root, allowing for floating-point error.
_UNIT_ROOT_THRESHOLD = 1 - 1e-12


def forecast_signal_regression(dataset: DataFrame) -> DataFrame:
    """Forecast each hold-out row with a per-country linear regression of next-period demand on current demand."""
    signal = col("market_signal")
    target = col(TARGET)
    slope = coalesce(when(has_variation(signal), regr_slope(target, signal)), lit(0.0))
    holdout_df = _join_holdout_estimates(
        dataset, slope=slope, intercept=avg(target) - slope * avg(signal)
    )
    prediction = col("intercept") + col("slope") * signal
    return holdout_df.select(
        *ROW_KEY_COLUMNS,
        target.alias("actual"),
        "slope",
        "intercept",
        prediction.alias("prediction"),
    )


def forecast_differenced_autoregression(dataset: DataFrame) -> DataFrame:
    """Forecast each country's hold-out rows from the end of training with an AR(1) model on first differences.

    The model is ``diff = c + phi * lagged diff``. If the fit is undetermined or non-stationary, the series is
    extrapolated by its mean difference instead.
    """
    # A row's target is the next row's signal, so the target's differences can be computed within each row.
    diff = when(col("time_index") >= 1, col(TARGET) - col("market_signal"))
    lagged_diff = when(col("time_index") >= 2, col("market_signal") - col("lag_1"))
    slope = regr_slope(diff, lagged_diff)
    is_stationary = (F.max(lagged_diff) - F.min(lagged_diff) >= _MIN_SPAN) & (
        F.abs(slope) < _UNIT_ROOT_THRESHOLD
    )
    holdout_df = _join_holdout_estimates(
        dataset,
        phi=when(is_stationary, slope).otherwise(0.0),
        c=when(is_stationary, regr_intercept(diff, lagged_diff)).otherwise(avg(diff)),
        last_value=max_by(TARGET, "time_index"),
        last_change=max_by(diff, "time_index"),
    )
    phi = col("phi")
    step = (col("time_index") - col("train_rows") + 1).cast("int")
    # The differences converge geometrically to the drift, so the forecast has a closed form for any horizon.
    drift = col("c") / (1 - phi)
    geometric_sum = (
        phi
        * when(phi > 0, -expm1(step * log(phi))).otherwise(1 - F.pow(phi, step))
        / (1 - phi)
    )
    prediction = (
        col("last_value") + step * drift + (col("last_change") - drift) * geometric_sum
    )
    return holdout_df.select(
        *ROW_KEY_COLUMNS,
        step.alias("step"),
        col(TARGET).alias("actual"),
        prediction.alias("prediction"),
    )


def _join_holdout_estimates(dataset: DataFrame, **estimates: Column) -> DataFrame:
    """Join each country's ``train_rows`` count and parameter estimates to its hold-out rows.

    The estimates are null for countries with fewer than ``MIN_TRAIN_ROWS`` training rows.
    """
    has_min_rows = count("*") >= MIN_TRAIN_ROWS
    estimate_exprs = (
        when(has_min_rows, estimate).alias(name) for name, estimate in estimates.items()
    )
    estimates_df = (
        train_rows(dataset)
        .groupBy("country")
        .agg(count("*").alias("train_rows"), *estimate_exprs)
    )
    return lookup_join(filter_holdout_rows(dataset), estimates_df, ["country"]).fillna(
        {"train_rows": 0}
    )
