"""Plans for individual forecasting models, model comparison suites and future-period forecasts."""

from __future__ import annotations

import zlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from itinera import __version__
from itinera.forecasting import (
    additive,
    features,
    limitations,
    outlook,
    regressions,
    sarimax,
    suites,
    validation,
)
from itinera.forecasting.metrics import rank_models
from itinera.forecasting.models import ADDITIVE, BOOSTING, FOREST, SARIMAX, SHORT_SUITE
from itinera.forecasting.monitoring import compute_monitoring_metrics
from itinera.forecasting.splits import (
    filter_holdout_rows,
    train_rows,
    add_holdout_split,
)
from itinera.forecasting.suites import ModelComparison, Forecasts, SuiteSettings
from itinera.forecasting.trees import TreeForecaster
from itinera.operators.gold import score
from itinera.operators.publish import store_gold
from itinera.operators.statistics import fixed_bin_histogram
from itinera.plans.series import ForecastInputs, modeling_dataset
from itinera.session import run_concurrently, tree_tasks
from itinera.sources.layers import GOLD, MODELS, REPORTS, Layers
from itinera.sources.storage import get_shared_root, sole_writer
from itinera.sources.tables import fingerprint, source_paths

DEFAULT_SETTINGS = SuiteSettings()
SAVED_MODEL = "best_model"


def forest_forecast(
    spark: SparkSession, source_dir: str, settings: SuiteSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast the holdout set with a single random forest trained on all countries."""
    dataset = add_holdout_split(modeling_dataset(spark, source_dir))
    model = TreeForecaster.fit_all(train_rows(dataset), {FOREST: settings.forest})[
        FOREST
    ]
    return _select_actual_and_prediction(
        model.predict(filter_holdout_rows(dataset), "prediction")
    )


def boosting_forecast(
    spark: SparkSession, source_dir: str, settings: SuiteSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast the holdout set with a single gradient-boosted model trained on all countries.

    ``SuiteSettings(boosting=SLOW_LEARNING_BOOSTING)`` selects the other preset: 250 trees at a learning rate of 0.05.
    """
    dataset = add_holdout_split(modeling_dataset(spark, source_dir))
    model = TreeForecaster.fit_all(train_rows(dataset), {BOOSTING: settings.boosting})[
        BOOSTING
    ]
    return _select_actual_and_prediction(
        model.predict(filter_holdout_rows(dataset), "prediction")
    )


def feature_importance(
    spark: SparkSession, source_dir: str, settings: SuiteSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the random forest's features by their share of the total error reduction."""
    train_df = train_rows(add_holdout_split(modeling_dataset(spark, source_dir)))
    return TreeForecaster.fit_all(train_df, {FOREST: settings.forest})[
        FOREST
    ].feature_importance()


def sarimax_forecast(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the holdout set with per-country SARIMAX models, and write a report of skipped and failed countries."""
    dataset = add_holdout_split(modeling_dataset(spark, source_dir))
    history = limitations.summarize_dataset_history(dataset)
    fitted_models = sarimax.fit(train_rows(dataset), history)
    excluded_countries = limitations.find_skipped_countries(
        history, [SARIMAX]
    ).unionByName(sarimax.failed_countries(fitted_models))
    Layers(spark, output_dir).write(REPORTS, "sarimax_limitations", excluded_countries)
    return _select_actual_and_prediction(
        sarimax.predict(fitted_models, filter_holdout_rows(dataset), "prediction")
    )


def additive_forecast(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the holdout set with per-country trend and seasonality, and write a report of skipped countries."""
    dataset = _load_series_with_holdout(spark, source_dir)
    skipped_countries = limitations.find_skipped_countries(
        limitations.summarize_dataset_history(dataset), [ADDITIVE]
    )
    Layers(spark, output_dir).write(REPORTS, "additive_limitations", skipped_countries)
    return _select_actual_and_prediction(
        additive.predict(
            additive.fit(train_rows(dataset)),
            filter_holdout_rows(dataset),
            "prediction",
        )
    )


def differenced_ar_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast the holdout set from the end of training with a per-country autoregression on first differences."""
    return regressions.forecast_differenced_autoregression(
        _load_series_with_holdout(spark, source_dir)
    )


def signal_regression_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress next-period demand on current demand per country, and return holdout forecasts with the coefficients."""
    return regressions.forecast_signal_regression(
        _load_series_with_holdout(spark, source_dir)
    )


def cv_scores(
    spark: SparkSession, source_dir: str, settings: SuiteSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return error metrics for both tree models in each of five expanding-window cross-validation folds."""
    return validation.cross_validate(
        modeling_dataset(spark, source_dir), settings.light
    )


def cv_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: SuiteSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the cross-validation results, and return the variability of each tree model's errors across folds."""
    return _run_cross_validation(
        Layers(spark, output_dir), modeling_dataset(spark, source_dir), settings
    )


def short_forecast_suite(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: SuiteSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare two baselines and two tree models on the last six months, and write their forecasts and error metrics."""
    return run_short_suite(
        Layers(spark, output_dir), ForecastInputs(spark, source_dir).market, settings
    )


def full_forecast_suite(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: SuiteSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare six models on the holdout set, save all results and the deployable model, and return the ranking."""
    inputs = ForecastInputs(spark, source_dir)
    tag = model_tag(spark, source_paths(source_dir), settings)
    return run_full_suite(
        Layers(spark, output_dir), score(inputs.signals), inputs.market, settings, tag
    )


def gold_with_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: SuiteSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write and return the gold table enriched with the best model's latest forecast for each destination's country."""
    layers = Layers(spark, output_dir)
    inputs = ForecastInputs(spark, source_dir)
    gold = store_gold(layers, inputs.signals)
    comparison = ModelComparison.run(
        add_holdout_split(features.build_modeling_rows(gold, inputs.market)),
        settings.full,
    )
    enriched_gold = suites.attach_forecast(
        gold, comparison.predictions, comparison.best
    )
    return layers.write(GOLD, "gold_with_forecast", enriched_gold)


def best_forecast_view(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: SuiteSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the holdout rows with the best model's forecast, a display band, the residual and the naive forecast.

    If ``output_dir`` contains a full suite run, its results are reused and no models are fitted.
    """
    return read_or_build_forecasts(
        Layers(spark, output_dir), source_dir, settings
    ).view()


def residual_histogram(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: SuiteSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the residuals of ``best_forecast_view``, and return their 20-bin histogram to reveal forecast bias."""
    layers = Layers(spark, output_dir)
    forecasts = read_or_build_forecasts(layers, source_dir, settings)
    forecast_view = forecasts.view().dropna(subset="residual")
    residuals = forecast_view.select(
        *features.ROW_KEY_COLUMNS, "model", "actual", "prediction", "residual"
    )
    histogram = fixed_bin_histogram(
        layers.write(REPORTS, "residuals", residuals), "residual"
    )
    model_col = lit(forecasts.best.name).alias("model")
    return histogram.select(
        "bin",
        model_col,
        "lower_edge",
        "upper_edge",
        col("value_count").alias("residual_count"),
    )


def forecast_monitoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: SuiteSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write and return each model's errors by month and by country, flagged where the persistence baseline is better.

    Stored forecasts are evaluated if they exist; otherwise the models are fitted first. Without ``output_dir``, the
    forecasts are stored in the shared directory under their model tag for reuse by later sessions.
    """
    forecasts_dir = (
        output_dir
        or f"{get_shared_root(spark)}/forecasts-{model_tag(spark, source_paths(source_dir), settings)}"
    )
    layers = Layers(spark, forecasts_dir)
    report = compute_monitoring_metrics(
        read_or_build_forecasts(layers, source_dir, settings).predictions
    )
    return layers.write(REPORTS, "forecast_monitoring", report)


def saved_model_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: SuiteSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast the next month for each country with the saved model, training it only if it is missing or stale.

    Without ``output_dir``, the model is saved in the shared directory under its tag for reuse by later sessions.
    """
    tag = model_tag(spark, source_paths(source_dir), settings)
    model_dir = Layers(
        spark, output_dir or f"{get_shared_root(spark)}/model-{tag}"
    ).path(MODELS, SAVED_MODEL)
    features_df = ForecastInputs(spark, source_dir).feature_rows()
    with sole_writer(model_dir):
        if TreeForecaster.saved_tag(spark, model_dir) != tag:
            ModelComparison.run(
                add_holdout_split(features.filter_labelled_rows(features_df)),
                settings.full,
            ).deployable.save(model_dir, tag)
    return outlook.forecast_next_month(
        TreeForecaster.load(spark, model_dir), features_df
    )


def next_quarter_forecast(
    spark: SparkSession, source_dir: str, settings: SuiteSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast the three months after each country's last observation with persistence, moving average and boosting."""
    return outlook.forecast_recursively(
        ForecastInputs(spark, source_dir).market, settings.boosting
    )


def run_short_suite(
    layers: Layers, market: DataFrame, settings: SuiteSettings
) -> DataFrame:
    """Run the short suite on clean market data, write its forecasts and error metrics, and return the metrics."""
    predictions = suites.short_predictions(
        features.build_short_suite_dataset(market), settings.light
    )
    stored_predictions = layers.write(REPORTS, "short_predictions", predictions)
    return layers.write(
        REPORTS,
        "short_forecast_suite",
        rank_models(stored_predictions, SHORT_SUITE).drop("status"),
    )


def run_full_suite(
    layers: Layers,
    gold: DataFrame,
    market: DataFrame,
    settings: SuiteSettings,
    tag: str,
) -> DataFrame:
    """Run the full suite and cross-validation on one modelling dataset, write all results, and return the ranking."""
    dataset = layers.write(
        REPORTS, "modeling_dataset", features.build_modeling_rows(gold, market)
    )
    split_df = add_holdout_split(dataset)

    def compare_models() -> DataFrame:
        comparison = ModelComparison.run(split_df, settings.full)
        comparison.deployable.save(layers.path(MODELS, SAVED_MODEL), tag)
        layers.write(
            GOLD,
            "gold_with_forecast",
            suites.attach_forecast(gold, comparison.predictions, comparison.best),
        )
        reports = {
            "feature_importance": comparison.trees[FOREST].feature_importance(),
            "model_limitations": comparison.limitations,
            "best_model_summary": comparison.summary(),
        }
        layers.write_all(REPORTS, reports)
        return comparison.store(layers).performance

    cross_validate = partial(_run_cross_validation, layers, dataset, settings)
    return run_concurrently(
        layers.spark, {"compare": compare_models, "validate": cross_validate}
    )["compare"]


def model_tag(spark: SparkSession, paths: list[str], settings: SuiteSettings) -> str:
    """Build a cache key for a trained model from its source files, its settings and the library version."""
    return f"{fingerprint(spark, paths)}-{settings_tag(spark, settings)}"


def settings_tag(spark: SparkSession, settings: SuiteSettings) -> str:
    """Return the source-independent suffix of a ``model_tag``."""
    return f"{zlib.crc32(repr((settings.full, tree_tasks(spark))).encode()):08X}-{__version__}"


def read_or_build_forecasts(
    layers: Layers, source_dir: str, settings: SuiteSettings
) -> Forecasts:
    """Read the stored forecasts, or run the six-model comparison and write its forecasts if none exist."""
    with sole_writer(layers.path(GOLD, suites.PREDICTIONS)):
        if Forecasts.are_stored(layers):
            return Forecasts.read(layers)
        return ModelComparison.run(
            add_holdout_split(modeling_dataset(layers.spark, source_dir)), settings.full
        ).store(layers)


def _run_cross_validation(
    layers: Layers, dataset: DataFrame, settings: SuiteSettings
) -> DataFrame:
    scores = layers.write(
        REPORTS, "cv_scores", validation.cross_validate(dataset, settings.light)
    )
    results = layers.write(REPORTS, "cv_results", validation.fold_results(scores))
    return layers.write(REPORTS, "cv_summary", validation.stability(results))


def _load_series_with_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    return add_holdout_split(
        features.build_series_dataset(ForecastInputs(spark, source_dir).market)
    )


def _select_actual_and_prediction(df: DataFrame) -> DataFrame:
    return df.select(
        *features.ROW_KEY_COLUMNS, col(features.TARGET).alias("actual"), "prediction"
    )
