"""Flag countries and periods where hold-out forecasts underperform the naive baseline, which overall scores can hide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, grouping, inline, struct, when

from itinera.forecasting.metrics import build_error_metrics
from itinera.forecasting.models import FULL_SUITE, PERSISTENCE, Model
from itinera.scale.frames import alias_columns

# Round errors to this many decimals before comparing, so floating-point summation order cannot trigger a flag.
_DECIMALS = 9


def compute_monitoring_metrics(
    predictions_df: DataFrame, models: Sequence[Model] = FULL_SUITE
) -> DataFrame:
    """Compute each model's error metrics per period and per country, with one scan and one shuffle of partial sums.

    ``bias`` is the mean of actual minus prediction. The persistence baseline is evaluated only on rows that the model
    predicts, and ``worse_than_naive`` is true if the baseline has the lower RMSE there. Without such rows, all error
    metrics are null.
    """
    model_structs = (
        struct(*alias_columns({"model": model.name, "prediction": col(model.column)}))
        for model in models
    )
    unpivoted_df = predictions_df.select(
        "period", "country", "actual", PERSISTENCE.column, inline(array(*model_structs))
    )
    actual = col("actual")
    prediction = col("prediction")
    agg_exprs = {
        "scope": when(grouping("country") == 1, "period").otherwise("country"),
        "test_rows": count("*"),
        **build_error_metrics(actual, prediction),
        "bias": avg(actual - prediction),
        "persistence_rmse": build_error_metrics(
            actual, when(prediction.isNotNull(), col(PERSISTENCE.column))
        )["rmse"],
    }
    grouped = unpivoted_df.groupingSets(
        [["model", "period"], ["model", "country"]], "model", "period", "country"
    )
    is_worse = F.round("rmse", _DECIMALS) > F.round("persistence_rmse", _DECIMALS)
    return grouped.agg(*alias_columns(agg_exprs)).select(
        "model",
        "scope",
        "period",
        "country",
        *list(agg_exprs)[1:],
        is_worse.alias("worse_than_naive"),
    )
