"""Plans for forecasting datasets, train/test splits and baseline models."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from itinera import __version__
from itinera.forecasting import baselines, drift, features, limitations, splits
from itinera.forecasting.metrics import score_models
from itinera.forecasting.models import BASELINES
from itinera.forecasting.preprocessor import FEATURES_COLUMN, Preprocessor
from itinera.forecasting.scaling import scale_features
from itinera.operators.gold import score, signals_from_raw
from itinera.plans.processing import clean_market
from itinera.plans.scoring import gold_table
from itinera.sources.layers import MODELS, REPORTS, Layers
from itinera.sources.storage import sole_writer, stage
from itinera.sources.tables import (
    fingerprint,
    read_datasets,
    read_destination_names,
    source_paths,
    get_persistent_folder,
)


def country_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the gold table to one row of static features per country."""
    return features.build_country_features(gold_table(spark, source_dir))


def short_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build lag and calendar features for one-month-ahead forecasting, holding out the last six months."""
    return features.build_short_suite_dataset(ForecastInputs(spark, source_dir).market)


def demand_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every demand row with its lags, rolling statistics and the next value as the target."""
    return features.build_demand_window_features(
        ForecastInputs(spark, source_dir).market
    )


def modeling_dataset(
    spark: SparkSession, source_dir: str, train_medians: bool = False
) -> DataFrame:
    """Return one labelled row per country and period, with missing values imputed in the 28 numeric features."""
    return features.filter_labelled_rows(
        ForecastInputs(spark, source_dir).feature_rows(train_medians)
    )


def series_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each country's training and hold-out date ranges and row counts, and whether it has duplicate periods."""
    period_counts_df = stage(
        splits.count_rows_per_period(clean_market(spark, source_dir))
    )
    return splits.summarize_country_history(splits.add_holdout_split(period_counts_df))


def holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a one-row summary of the hold-out split: the first 80% of periods for training, the rest for testing."""
    return splits.summarize_holdout(series_history(spark, source_dir))


def model_limitations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the countries that the SARIMAX and additive models must skip, each with the reason."""
    return limitations.find_skipped_countries(series_history(spark, source_dir))


def cv_folds(
    spark: SparkSession, source_dir: str, whole_periods: bool = False
) -> DataFrame:
    """Return the train and test date ranges and sizes of the five expanding-window cross-validation folds."""
    row_keys_df = features.build_series_dataset(
        ForecastInputs(spark, source_dir).market
    ).select(*features.ROW_KEY_COLUMNS)
    return splits.summarize_folds(
        splits.assign_folds(row_keys_df, whole_periods=whole_periods)
    )


def month_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample each country's training and hold-out rows to the gap-free monthly series the per-country models need."""
    return features.resample_monthly(
        splits.add_holdout_split(modeling_dataset(spark, source_dir))
    )


def scaled_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardise the features and encode the country in the modelling dataset, fitting on the training rows only."""
    return scale_features(splits.add_holdout_split(modeling_dataset(spark, source_dir)))


def model_inputs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a feature vector for every row at or after the hold-out cutoff, and return the vector entries.

    Uses the preprocessor saved for this input, first fitting it on the training rows and saving it if there is none.
    Without ``output_dir`` it is saved to the shared directory so that later sessions can reuse it.
    """
    preprocessor, inference_df = ForecastInputs(
        spark, source_dir
    ).preprocessor_and_new_rows(output_dir)
    return write_feature_vectors(Layers(spark, output_dir), preprocessor, inference_df)


def write_feature_vectors(
    layers: Layers, preprocessor: Preprocessor, rows: DataFrame
) -> DataFrame:
    """Write the feature vector of each row and return the entries of the written vectors."""
    vectors_df = layers.write(
        REPORTS,
        "model_inputs",
        preprocessor.transform(rows).select(*features.ROW_KEY_COLUMNS, FEATURES_COLUMN),
    )
    return preprocessor.entries(vectors_df, ["country", "time_index"])


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each feature's distribution drift between the training and hold-out sets, on a scale from 0 to 1."""
    return drift.compute_feature_drift(
        splits.add_holdout_split(modeling_dataset(spark, source_dir))
    )


def baseline_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each hold-out row with its persistence and moving-average forecasts."""
    return baselines.forecast_holdout_baselines(
        ForecastInputs(spark, source_dir).market
    )


def baseline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hold-out error metrics of both baselines."""
    return score_models(baseline_forecasts(spark, source_dir), BASELINES)


def rolling_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the errors of both baselines at horizons of one to three steps, using every month as a forecast origin."""
    return baselines.rolling_backtest(ForecastInputs(spark, source_dir).market)


class ForecastInputs:
    """Shared inputs for the forecasting models, materialized on first use so that each source is cleaned only once."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._sources = (spark, source_dir)

    @cached_property
    def market(self) -> DataFrame:
        """The cleaned and staged market table."""
        return stage(clean_market(*self._sources))

    @cached_property
    def signals(self) -> DataFrame:
        """The destinations with their signals, before scoring."""
        return signals_from_raw(
            read_datasets(*self._sources),
            read_destination_names(*self._sources),
            self.market,
        )

    def feature_rows(self, train_medians: bool = False) -> DataFrame:
        """Return every market row with all numeric features, including each country's latest, still unlabelled row."""
        return features.feature_rows(
            self.market,
            features.build_country_features(score(self.signals)),
            train_medians,
        )

    def preprocessor_and_new_rows(
        self, output_dir: str | None
    ) -> tuple[Preprocessor, DataFrame]:
        """Return the saved preprocessor, fitting it if missing or stale, and the unimputed rows after the training period."""
        spark, source_dir = self._sources
        layers = Layers(
            spark,
            output_dir or get_persistent_folder(spark, "preprocessor", source_dir),
        )
        features_df = features.build_unimputed_features(
            self.market, features.build_country_features(score(self.signals))
        )
        is_after_training = col("period") >= splits.compute_holdout_cutoff(
            features.filter_labelled_rows(features_df)
        )
        preprocessor_dir = layers.path(MODELS, "preprocessor")
        tag = f"{fingerprint(spark, source_paths(source_dir))}-{__version__}"
        with sole_writer(preprocessor_dir):
            if Preprocessor.saved_tag(spark, preprocessor_dir) != tag:
                Preprocessor.fit(
                    features.filter_labelled_rows(
                        features.impute_missing_features(features_df)
                    ).filter(~is_after_training)
                ).save(preprocessor_dir, tag)
        return Preprocessor.load(spark, preprocessor_dir), features_df.filter(
            is_after_training
        )
