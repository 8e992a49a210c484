"""Model comparison on a chronological hold-out set, and the outputs derived from the best model."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, max_by, struct
from pyspark.sql.types import StructType

from itinera.forecasting import additive, limitations, sarimax, splits
from itinera.forecasting.baselines import add_baseline_forecasts
from itinera.forecasting.features import ROW_KEY_COLUMNS, SHORT_SUITE_FEATURES, TARGET
from itinera.forecasting.metrics import UNAVAILABLE, rank_models
from itinera.forecasting.models import (
    ADDITIVE,
    BASELINES,
    BOOSTING,
    MODELS_BY_NAME,
    FOREST,
    FULL_SUITE,
    MOVING_AVERAGE,
    PERSISTENCE,
    SARIMAX,
    SHORT_SUITE,
    Model,
)
from itinera.forecasting.trees import (
    BoostingSettings,
    ForestSettings,
    TreeForecaster,
    TreeSettings,
    add_tree_predictions,
    fit_trees,
)
from itinera.functions.labels import NOT_AVAILABLE, format_fixed
from itinera.scale.frames import literal_frame
from itinera.scale.joins import KeySkewStats, lookup_join
from itinera.session import run_concurrently
from itinera.sources.layers import GOLD, REPORTS, Layers
from itinera.sources.storage import stage

# Lower and upper multipliers for the band plotted around a forecast. It is a visual aid, not a confidence interval.
DISPLAY_BAND = (0.92, 1.08)

PREDICTIONS = "forecast_predictions"
RANKING = "full_forecast_suite"

_PREDICTION_COLUMNS = (
    *ROW_KEY_COLUMNS,
    "demand_index",
    "actual",
    *(model.column for model in FULL_SUITE),
)
_PERFORMANCE_SCHEMA = (
    "model string, approach_type string, n_pairs bigint, mae double, rmse double, mape double, r2 double, "
    "status string, rmse_rank int, is_best boolean, interpretation string"
)


@dataclass(frozen=True)
class SuiteSettings:
    """Tree model settings for the suites. The short suite and cross-validation use the smaller forest."""

    forest: ForestSettings = ForestSettings()
    light_forest: ForestSettings = ForestSettings(trees=250)
    boosting: BoostingSettings = BoostingSettings()

    @property
    def full(self) -> TreeSettings:
        """Tree model settings for the full comparison."""
        return {BOOSTING: self.boosting, FOREST: self.forest}

    @property
    def light(self) -> TreeSettings:
        """Tree model settings for the short suite and cross-validation."""
        return {BOOSTING: self.boosting, FOREST: self.light_forest}


def short_predictions(features_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the test rows of the split short-suite features with actual demand and all four models' forecasts."""
    holdout_df = splits.filter_holdout_rows(features_df).withColumns(
        {
            "actual": col("demand_index"),
            PERSISTENCE.column: col("lag_1"),
            MOVING_AVERAGE.column: col("ma_3"),
        }
    )
    for model, pipeline in fit_trees(
        splits.train_rows(features_df), SHORT_SUITE_FEATURES, "demand_index", settings
    ).items():
        holdout_df = add_tree_predictions(pipeline, holdout_df, model.column)
    return holdout_df.select(
        "country",
        "time_index",
        "month",
        "actual",
        *(model.column for model in SHORT_SUITE),
    )


@dataclass(frozen=True)
class Forecasts:
    """Hold-out predictions of the six forecasters, their ranking, and the best model."""

    predictions: DataFrame
    performance: DataFrame
    best: Model

    @staticmethod
    def are_stored(layers: Layers) -> bool:
        """Return whether the predictions and ranking tables both exist in the output folder."""
        return layers.has(GOLD, PREDICTIONS) and layers.has(REPORTS, RANKING)

    @staticmethod
    def read(layers: Layers) -> Forecasts:
        """Read the stored forecasts from the output folder."""
        performance_df = layers.read(
            REPORTS, RANKING, StructType.fromDDL(_PERFORMANCE_SCHEMA).names
        )
        best_model = MODELS_BY_NAME[performance_df.filter("is_best").first().model]
        return Forecasts(
            layers.read(GOLD, PREDICTIONS, _PREDICTION_COLUMNS),
            performance_df,
            best_model,
        )

    def store(self, layers: Layers) -> Forecasts:
        """Write both tables and return them as read back from storage."""
        predictions_df = layers.write(GOLD, PREDICTIONS, self.predictions)
        return Forecasts(
            predictions_df, layers.write(REPORTS, RANKING, self.performance), self.best
        )

    def view(self) -> DataFrame:
        """Return the hold-out rows with the naive forecast and the best model's forecast, display band and residual."""
        prediction = col(self.best.column)
        return self.predictions.select(
            *ROW_KEY_COLUMNS,
            "actual",
            PERSISTENCE.column,
            lit(self.best.name).alias("model"),
            prediction.alias("prediction"),
            (DISPLAY_BAND[0] * prediction).alias("lower_band"),
            (DISPLAY_BAND[1] * prediction).alias("upper_band"),
            (col("actual") - prediction).alias("residual"),
        )

    def view_with_errors(self) -> DataFrame:
        """Return ``view`` with the residual replaced by the best model's overall hold-out error metrics."""
        best_metrics = self.performance.filter("is_best").first()
        metric_columns = {
            f"model_{name}": lit(best_metrics[name]).cast("double")
            for name in ("mae", "rmse", "mape")
        }
        return self.view().drop("residual").withColumns(metric_columns)


@dataclass(frozen=True)
class ModelComparison(Forecasts):
    """Six forecasters fitted on the same training set and evaluated on the same hold-out set."""

    limitations: DataFrame
    trees: dict[Model, TreeForecaster]

    @classmethod
    def run(cls, dataset: DataFrame, settings: TreeSettings) -> ModelComparison:
        """Fit all models concurrently on the split dataset and select the one with the lowest hold-out RMSE."""
        spark = dataset.sparkSession
        train_df = splits.train_rows(dataset)
        history_df = limitations.summarize_dataset_history(dataset)
        fitted_models = run_concurrently(
            spark,
            {
                "trees": partial(TreeForecaster.fit_all, train_df, settings),
                "sarimax": partial(sarimax.fit, train_df, history_df),
                "additive": partial(stage, additive.fit(train_df)),
            },
        )
        holdout_df = add_baseline_forecasts(
            splits.filter_holdout_rows(dataset)
        ).withColumn("actual", col(TARGET))
        skew_stats = KeySkewStats(
            history_df.select("country", "test_rows"), ["country"], "test_rows"
        )
        holdout_df = sarimax.predict(
            fitted_models["sarimax"], holdout_df, SARIMAX.column, skew_stats
        )
        holdout_df = additive.predict(
            fitted_models["additive"], holdout_df, ADDITIVE.column, skew_stats
        )
        for model, forecaster in fitted_models["trees"].items():
            holdout_df = forecaster.predict(holdout_df, model.column, skew_stats)
        predictions_df = stage(holdout_df.select(*_PREDICTION_COLUMNS))

        scores = sorted(
            rank_models(predictions_df, FULL_SUITE).collect(),
            key=lambda score: score.rmse_rank,
        )
        return cls(
            predictions=predictions_df,
            performance=literal_frame(
                spark, map(_build_performance_row, scores), _PERFORMANCE_SCHEMA
            ),
            limitations=limitations.find_skipped_countries(history_df).unionByName(
                sarimax.failed_countries(fitted_models["sarimax"])
            ),
            best=MODELS_BY_NAME[scores[0].model],
            trees=fitted_models["trees"],
        )

    @property
    def deployable(self) -> TreeForecaster:
        """The model to save for later scoring: the best model if it is tree-based, otherwise the random forest."""
        return self.trees.get(self.best, self.trees[FOREST])

    def summary(self) -> DataFrame:
        """Return a single row with the best model's name and a one-line summary of its metrics."""
        formatted_metrics = (
            coalesce(format_fixed(col(name), 2), lit(NOT_AVAILABLE))
            for name in ("mae", "rmse", "mape", "r2")
        )
        summary_text = format_string(
            "%s has the lowest hold-out RMSE: MAE=%s, RMSE=%s, MAPE=%s%%, R2=%s",
            "model",
            *formatted_metrics,
        )
        return self.performance.filter("is_best").select(
            "model", summary_text.alias("summary")
        )


def get_forecast_date_ranges(predictions_df: DataFrame) -> DataFrame:
    """Return each country's first and last hold-out period."""
    return predictions_df.groupBy("country").agg(
        F.min("period").alias("test_start"), F.max("period").alias("test_end")
    )


def attach_forecast(
    gold_df: DataFrame, predictions_df: DataFrame, model: Model
) -> DataFrame:
    """Join the given model's latest hold-out forecast for each country to the gold table."""
    forecast_struct = struct(
        col("period").alias("forecast_period"),
        col(model.column).alias("forecast_next_period"),
    )
    latest_df = (
        predictions_df.groupBy("country")
        .agg(max_by(forecast_struct, "time_index").alias("last"))
        .select("country", "last.*")
    )
    return lookup_join(
        gold_df.withColumn("best_model", lit(model.name)), latest_df, ["country"]
    )


def _build_performance_row(score: Row) -> tuple:
    model = MODELS_BY_NAME[score.model]
    if score.status == UNAVAILABLE:
        interpretation = (
            "Gave no forecast for this data; the limitations report says why."
        )
    elif model in BASELINES:
        interpretation = (
            "A yardstick: a model is only worth running if it does better than this."
        )
    else:
        interpretation = "A contender for forecasting country demand and steering the marketing budget."
    return model.name, model.approach, *score[1:], score.rmse_rank == 1, interpretation
