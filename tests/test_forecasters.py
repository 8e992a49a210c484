"""Tests for the forecasting models: holdout accuracy, recovery of known patterns and absence of data leakage."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from itinera.forecasting import features, limitations, outlook, splits
from itinera.forecasting.binning import FeatureBins
from itinera.forecasting.metrics import score_models
from itinera.forecasting.models import BOOSTING, FOREST, PERSISTENCE
from itinera.forecasting.scaling import scale_features
from itinera.forecasting.trees import (
    SLOW_LEARNING_BOOSTING,
    BoostingSettings,
    ForestSettings,
    TreeForecaster,
    add_tree_predictions,
    get_ensemble_stages,
    fit_trees,
)
from itinera.operators.cleaning import clean_market
from itinera.plans import forecasts, series
from itinera.scale.frames import literal_frame
from itinera.session import TREE_TASKS_KEY
from tests import samples
from tests.comparing import assert_tables_equal


def make_market_df(spark, **values):
    return clean_market(
        samples.source(
            spark, "market_signals", samples.make_monthly_market_rows(**values)
        )
    )


def make_split_df(spark, **values):
    df = splits.add_holdout_split(
        features.build_series_dataset(make_market_df(spark, **values))
    )
    return df.withColumns(
        {name: lit(None).cast("double") for name in features.EXOGENOUS_FEATURES[1:]}
    )


def make_seasonal_series(months: int) -> list[float]:
    return [
        100 + 0.5 * index + 12 * math.sin(index * math.pi / 6)
        for index in range(months)
    ]


def test_settings_are_passed_to_spark_ml_estimators(spark):
    forest = ForestSettings().estimator()
    boosting = SLOW_LEARNING_BOOSTING.estimator()
    assert (
        forest.getNumTrees(),
        forest.getMinInstancesPerNode(),
        forest.getSeed(),
    ) == (300, 2, 42)
    assert (boosting.getMaxIter(), boosting.getStepSize(), boosting.getMaxDepth()) == (
        1 + 250,
        0.05 / 2,
        3,
    )


def test_boosting_starts_from_mean_and_applies_shrinkage_to_every_tree(spark):
    rows = [
        ("Ost", index, float(index % 2), 100.0 * (index % 2)) for index in range(40)
    ]
    train_df = literal_frame(
        spark, rows, "country string, time_index int, x double, y double"
    )
    model = fit_trees(train_df, ["x"], "y", {BOOSTING: BoostingSettings(trees=2)})[
        BOOSTING
    ]
    predictions = dict(
        add_tree_predictions(model, train_df, "prediction")
        .select("y", "prediction")
        .collect()
    )
    assert predictions == pytest.approx({0: 50 - 5 - 4.5, 100: 50 + 5 + 4.5})


def test_forest_is_independent_of_input_and_shuffle_partitioning(spark, strained):
    def fit_and_predict(session, num_partitions: int):
        df = features.build_series_dataset(
            make_market_df(
                session, Ost=make_seasonal_series(40), West=make_seasonal_series(30)
            )
        ).repartition(num_partitions)
        models = fit_trees(
            df,
            ["market_signal"],
            features.TARGET,
            {FOREST: ForestSettings(trees=45, depth=3)},
        )
        return add_tree_predictions(models[FOREST], df, "prediction")

    assert_tables_equal(fit_and_predict(spark, 1), fit_and_predict(strained, 5))


def make_noisy_df(spark, num_rows: int):
    feature_exprs = {
        name: F.hash("id", lit(name)) / 2**31 for name in features.NUMERIC_FEATURES
    }
    df = spark.range(num_rows).withColumns(
        {"country": lit("Ost"), "time_index": col("id"), **feature_exprs}
    )
    return df.withColumn(
        features.TARGET, 5 * col("market_signal") + F.hash("id") / 2**31
    )


@pytest.mark.parametrize(
    "trees, sizes", [(300, [75] * 4), (250, [63, 63, 62, 62]), (2, [1, 1])]
)
def test_subforests_split_trees_evenly_and_use_distinct_seeds(spark, trees, sizes):
    estimators = ForestSettings(trees=trees, tasks=3).grove_estimators()
    assert [estimator.getNumTrees() for estimator in estimators] == sizes
    assert len(
        {
            estimator.getSeed() + partition
            for estimator in estimators
            for partition in range(3)
        }
    ) == 3 * len(sizes)
    assert {
        (estimator.getMaxDepth(), estimator.getFeatureSubsetStrategy())
        for estimator in estimators
    } == {(7, "all")}


def test_forest_with_uneven_subforests_predicts_mean_of_distinct_trees(spark):
    df = make_noisy_df(spark, 200)
    forest = fit_trees(
        df,
        ["market_signal"],
        features.TARGET,
        {FOREST: ForestSettings(trees=6, depth=3)},
    )[FOREST]
    trees = [
        tree for subforest in get_ensemble_stages(forest) for tree in subforest.trees
    ]
    assert (
        len({tree.toDebugString.partition("\n")[2] for tree in trees})
        == len(trees)
        == 6
    )
    sample_df = df.filter("id < 5").orderBy("id")
    means = [
        np.mean([tree.predict(row.features) for tree in trees])
        for row in forest.transform(sample_df).collect()
    ]
    assert [
        row.guess for row in add_tree_predictions(forest, sample_df, "guess").collect()
    ] == pytest.approx(means)


def test_reloaded_forest_preserves_subforests_predictions_and_importances(
    spark, tmp_path
):
    df = make_noisy_df(spark, 200)
    model_dir = str(tmp_path / "forest")
    forest = TreeForecaster.fit_all(df, {FOREST: ForestSettings(trees=6, depth=3)})[
        FOREST
    ]
    forest.save(model_dir, "noisy rows")
    loaded = TreeForecaster.load(spark, model_dir)
    assert (loaded.model, loaded.settings) == (FOREST, forest.settings)
    assert_tables_equal(loaded.predict(df, "guess"), forest.predict(df, "guess"))
    tree_importances = [
        tree.featureImportances.toArray()
        for subforest in get_ensemble_stages(forest.pipeline)
        for tree in subforest.trees
    ]
    expected = dict(
        zip((*features.NUMERIC_FEATURES, "country"), np.mean(tree_importances, axis=0))
    )
    assert dict(
        loaded.feature_importance().select("feature", "importance").collect()
    ) == pytest.approx(expected)


def test_bin_edges_follow_quantiles_and_avoid_near_empty_bins(spark):
    tied_col = when(col("id") < 499, 0).when(col("id") < 502, 1).otherwise(2)
    df = spark.range(1001).withColumns({"tied": tied_col, "flat": lit(3.0)})
    bins = FeatureBins.fit_all(df, ["id", "tied", "flat"], [2, 4])
    assert bins[2].cuts == {"id": [500], "tied": [1], "flat": []}
    assert bins[4].cuts == {"id": [250, 500, 750], "tied": [1], "flat": []}


def test_boosting_is_independent_of_task_count(spark):
    feature_exprs = {
        name: F.hash("id", lit(name)) / 2**31 for name in ("a", "b", "c", "noise")
    }
    df = spark.range(40_000).withColumns(
        {"country": lit("Ost"), "time_index": col("id"), **feature_exprs}
    )
    df = df.withColumn("y", expr("sin(3 * a) + b * c + noise / 5"))
    settings = {
        num_tasks: BoostingSettings(trees=4, tasks=num_tasks) for num_tasks in (2, 16)
    }
    few_tasks_df, many_tasks_df = (
        add_tree_predictions(model, df, "guess")
        for model in fit_trees(df, "abc", "y", settings).values()
    )
    assert_tables_equal(
        few_tasks_df.filter("id < 3000"), many_tasks_df.filter("id < 3000")
    )


def test_task_count_scales_with_row_count_unless_set_by_session_or_caller(spark):
    def get_task_counts(session, num_rows: int, **overrides) -> list[int]:
        return [
            settings_cls(**overrides).for_rows(session, num_rows).tasks
            for settings_cls in (ForestSettings, BoostingSettings)
        ]

    assert get_task_counts(spark, 300) == [2, 1] and get_task_counts(
        spark, 10**9
    ) == [259, spark.sparkContext.defaultParallelism]
    session = spark.newSession()
    session.conf.set(TREE_TASKS_KEY, "24")
    assert get_task_counts(session, 300) == [24, 24] and get_task_counts(
        session, 300, tasks=3
    ) == [3, 3]


def test_forest_handles_feature_overflow_and_unseen_country(spark, tmp_path):
    market_rows = samples.make_monthly_market_rows(
        Ost=[1e200, *make_seasonal_series(30)], Unseen=[None] * 28 + [5, 6, 7]
    )
    forecast_df = forecasts.forest_forecast(
        spark,
        samples.write_sources(tmp_path, market_signals=market_rows),
        samples.SMALL_SUITE_SETTINGS,
    )
    assert {
        row.country for row in forecast_df.collect() if 80 < row.prediction < 130
    } == {"Ost", "Unseen"}


def test_recursive_forecast_feeds_each_prediction_into_next_step(spark):
    history = {"Ost": make_seasonal_series(30), "Pair": [10.0, 16.0], "Single": [7.0]}
    market_df = make_market_df(spark, **history)
    settings = BoostingSettings(trees=4)
    forecast_rows = (
        outlook.forecast_recursively(market_df, settings).orderBy("step").collect()
    )
    assert [row.moving_average for row in forecast_rows if row.country == "Pair"] == [
        13,
        13,
        14,
    ]
    single_forecasts = [
        (row.forecast_month, row.persistence)
        for row in forecast_rows
        if row.country == "Single"
    ]
    assert single_forecasts == [(samples.month(step), 7) for step in (1, 2, 3)]

    # With the forecasts appended as observations, the same model must reproduce them from the regular features.
    country_codes = features.build_country_codes(market_df)
    train_df = features.build_short_suite_features(market_df, country_codes)
    models = fit_trees(
        train_df, features.SHORT_SUITE_FEATURES, "demand_index", {BOOSTING: settings}
    )
    extended_history = {
        name: history[name]
        + [row.boosted for row in forecast_rows if row.country == name]
        for name in history
    }
    rescored_df = add_tree_predictions(
        models[BOOSTING],
        features.build_short_suite_features(
            make_market_df(spark, **extended_history), country_codes
        ),
        "again",
    )
    appended_rows = [
        row
        for row in rescored_df.collect()
        if row.time_index >= len(history[row.country])
    ]
    assert len(appended_rows) == 9 and all(
        row.again == row.demand_index for row in appended_rows
    )


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(2.0, 1.0), (0.0, 1.0), (None, 1.0), (4.0, None)], (2, 1, 1, 50, 0, "OK")),
        ([(0.0, 3.0)], (1, 3, 3, 0, None, "OK")),
        ([(0.1, 0.1)] * 3, (3, 0, 0, 0, 1, "OK")),
        ([(4.0, 2.0)] * 3, (3, 2, 2, 50, 0, "OK")),
        ([(1.0, None)], (0, None, None, None, None, "Unavailable")),
    ],
)
def test_error_metrics_handle_edge_cases(spark, pairs, expected):
    predictions_df = literal_frame(
        spark, pairs, f"actual double, {PERSISTENCE.column} double"
    )
    assert tuple(score_models(predictions_df, [PERSISTENCE]).first())[1:] == expected


def test_insufficient_history_raises_descriptive_error(spark, tmp_path):
    source_dir = samples.write_sources(
        tmp_path,
        market_signals=samples.make_monthly_market_rows(Ost=[1, 2], West=[3, 4]),
    )
    with pytest.raises(splits.NotEnoughHistory, match="two periods"):
        series.holdout_split(spark, source_dir)
    with pytest.raises(splits.NotEnoughHistory, match="at least 6 rows"):
        series.cv_folds(spark, source_dir)


def test_cv_folds_can_align_to_period_boundaries(spark, small_dir):
    folds = series.cv_folds(spark, small_dir, whole_periods=True).collect()
    assert len(folds) == 5 and all(fold.train_end < fold.test_start for fold in folds)


def test_median_imputation_can_be_fitted_on_training_periods_only(spark):
    market_df = make_market_df(spark, Ost=[1, 2, 3, 4, 5, 6, 7, 8, 900, 900, 900])
    feature_schema = ", ".join(f"{name} double" for name in features.COUNTRY_FEATURES)
    country_features_df = literal_frame(spark, [], f"country string, {feature_schema}")
    imputed_dfs = [
        features.feature_rows(market_df, country_features_df, train_medians)
        for train_medians in (False, True)
    ]
    first_rows = [df.filter("time_index = 0").first() for df in imputed_dfs]
    assert [(row.lag_1, row.visitors) for row in first_rows] == [(5.5, None), (4, None)]


def test_scaling_is_fitted_on_training_rows_only(spark):
    rows = [
        ("B", 0, "train", 1.0),
        ("B", 1, "train", None),
        ("A", 0, "train", 5.0),
        ("C", 0, "test", 1003.0),
    ]
    df = literal_frame(
        spark, rows, "country string, time_index int, split string, x double"
    )
    scaled_rows = scale_features(df, ["x"]).orderBy("country", "time_index").collect()
    assert [row.country_slot for row in scaled_rows] == [0, 1, 1, None]
    assert [row.z_x * math.sqrt(8 / 3) for row in scaled_rows] == pytest.approx(
        [2, -2, 0, 1000]
    )
