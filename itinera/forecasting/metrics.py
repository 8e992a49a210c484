"""Error metrics used to evaluate every model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from itinera.forecasting.models import Model
from itinera.functions.numeric import has_variation
from itinera.scale.frames import summary_rows
from itinera.scale.ordering import top_ranked

OK, UNAVAILABLE = "OK", "Unavailable"


def build_error_metrics(actual: Column, prediction: Column) -> dict[str, Column]:
    """Build aggregate expressions for row count, MAE, RMSE and MAPE over rows where both values are non-null.

    MAPE excludes actuals of 0, and is 0 if all actuals are 0.
    """
    error = actual - prediction
    n_pairs = count(error)
    return {
        "n_pairs": n_pairs,
        "mae": avg(F.abs(error)),
        "rmse": sqrt(avg(error * error)),
        "mape": when(
            n_pairs > 0, coalesce(100 * avg(F.abs(try_divide(error, actual))), lit(0.0))
        ),
    }


def r_squared(actual: Column, prediction: Column) -> Column:
    """Build the aggregate expression for R-squared, the proportion of variance explained.

    The result is null for fewer than two rows. For constant actuals, it is 1 if all predictions are exact, else 0.
    """
    error = actual - prediction
    mse = avg(error * error)
    paired_actual = when(error.isNotNull(), actual)
    variance = when(has_variation(paired_actual), var_pop(paired_actual))
    score = coalesce(1 - try_divide(mse, variance), (mse == 0).cast("double"))
    return when(count(error) > 1, score)


def score_models(predictions_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return one row of metrics per model, from a single scan of ``actual`` and each model's prediction column."""

    def build_score_row(model: Model) -> dict:
        actual = col("actual")
        prediction = col(model.column)
        metrics = build_error_metrics(actual, prediction)
        status = when(metrics["n_pairs"] > 0, OK).otherwise(UNAVAILABLE)
        return {
            "model": model.name,
            **metrics,
            "r2": r_squared(actual, prediction),
            "status": status,
        }

    return summary_rows(predictions_df, map(build_score_row, models))


def rank_models(predictions_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return ``score_models`` with an added ``rmse_rank`` column. Models without predictions rank last."""
    return top_ranked(
        score_models(predictions_df, models),
        [asc_nulls_last("rmse"), "model"],
        len(models),
        "rmse_rank",
    )
