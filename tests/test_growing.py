"""Tests that histogram-based tree training matches Spark ML's splits and produces compatible models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from itinera.forecasting import features, growing, trees
from itinera.forecasting.grown_models import as_model
from itinera.forecasting.models import BOOSTING, FOREST
from itinera.forecasting.trees import (
    BoostingSettings,
    ForestSettings,
    TreeForecaster,
    add_tree_predictions,
    fit_trees,
)


def make_training_df(spark, num_rows: int, feature_cols="abc"):
    random_exprs = {
        name: F.hash("id", lit(name)) / 2**31 for name in (*feature_cols, "noise")
    }
    df = spark.range(num_rows).withColumns(
        {"country": lit("Ost"), "time_index": col("id"), **random_exprs}
    )
    return df.withColumn(
        "y", expr("sin(3 * {}) + {} * {} + noise / 5".format(*feature_cols))
    )


def collect_sorted_by_id(df, column: str = "guess") -> np.ndarray:
    return df.select("id", column).toArrow().sort_by("id")[column].to_numpy()


def test_tree_without_bootstrap_matches_spark_ml(spark, monkeypatch):
    monkeypatch.setattr(growing, "_BLOCK_ROWS", 150)
    bin_exprs = {name: floor(4 * col(name)) + 5 for name in "abc"}
    df = make_training_df(spark, 3000).withColumns({"label": col("y"), **bin_exprs})
    df = VectorAssembler(inputCols=list(bin_exprs), outputCol="features").transform(df)
    estimator = RandomForestRegressor(
        numTrees=1, bootstrap=False, maxDepth=5, minInstancesPerNode=60
    )
    with growing.cache_blocks(df, list(bin_exprs), 9) as blocks:
        fitted_trees = growing.grow_forest(
            blocks, 9, count=1, depth=5, min_leaf_rows=60, seed=None
        )
    model = as_model(
        spark, RandomForestRegressionModel, estimator, 3, fitted_trees, [1.0]
    )
    reference_model = estimator.fit(df)
    actual, expected = (
        collect_sorted_by_id(fitted.transform(df), "prediction")
        for fitted in (model, reference_model)
    )
    assert actual == pytest.approx(expected, abs=1e-12)
    assert model.featureImportances.toArray() == pytest.approx(
        reference_model.featureImportances.toArray()
    )


def test_histogram_boosting_matches_spark_ml(spark, monkeypatch):
    df = make_training_df(spark, 3000)
    settings = {BOOSTING: BoostingSettings(trees=5, tasks=2)}
    expected = collect_sorted_by_id(
        add_tree_predictions(fit_trees(df, "abc", "y", settings)[BOOSTING], df, "guess")
    )
    monkeypatch.setattr(trees, "FEW_ROWS", 0)
    monkeypatch.setattr(growing, "_TREES_PER_CACHE", 2)
    actual = collect_sorted_by_id(
        add_tree_predictions(fit_trees(df, "abc", "y", settings)[BOOSTING], df, "guess")
    )
    assert actual == pytest.approx(expected, abs=1e-8)


def test_bootstrap_samples_are_poisson_deterministic_and_independent():
    def draw_counts(block_id=(0, 0), seed=42, tree_index=0):
        return growing._draw_bootstrap_counts(
            growing.Block(block_id, None, np.zeros(200_000)), seed, tree_index
        )

    assert np.bincount(draw_counts())[:4] / 200_000 == pytest.approx(
        np.exp(-1) / [1, 1, 2, 6], abs=0.004
    )
    assert (draw_counts() == draw_counts()).all()
    draws = [
        draw_counts(),
        draw_counts(block_id=(0, 1)),
        draw_counts(block_id=(1, 0)),
        draw_counts(seed=43),
        draw_counts(tree_index=1),
    ]
    assert np.corrcoef(draws) == pytest.approx(np.eye(5), abs=0.01)


def test_constant_labels_produce_no_splits(spark):
    df = spark.range(0, 500, numPartitions=2).selectExpr("id % 7 AS a", "0.1D AS label")
    with growing.cache_blocks(df, ["a"], 7) as blocks:
        (tree,) = growing.grow_forest(
            blocks, 7, count=1, depth=2, min_leaf_rows=2, seed=1
        )
    assert tree.means() == pytest.approx([0.1])


def test_large_input_uses_histogram_training_and_models_round_trip(
    spark, tmp_path, monkeypatch
):
    for estimator_cls in (RandomForestRegressor, GBTRegressor):
        monkeypatch.setattr(
            estimator_cls, "fit", lambda *_: pytest.fail("fitted row by row")
        )
    df = make_training_df(spark, 70_000, features.NUMERIC_FEATURES).withColumnRenamed(
        "y", features.TARGET
    )
    settings = {
        FOREST: ForestSettings(trees=4, depth=3, groves=2),
        BOOSTING: BoostingSettings(2, learning_rate=0.7),
    }
    sample_df = df.filter("id < 500")
    for model, forecaster in TreeForecaster.fit_all(df, settings).items():
        model_dir = str(tmp_path / model.column)
        predictions = collect_sorted_by_id(forecaster.predict(sample_df, "guess"))
        assert (
            np.std(predictions - collect_sorted_by_id(sample_df, features.TARGET))
            < 0.45
        )
        forecaster.save(model_dir, "many rows")
        loaded = TreeForecaster.load(spark, model_dir)
        assert (
            loaded.model == model
            and (
                collect_sorted_by_id(loaded.predict(sample_df, "guess")) == predictions
            ).all()
        )
