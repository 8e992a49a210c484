"""Tests that vectorized predictions from histogram-trained trees match the equivalent Spark ML models."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel

from itinera.forecasting import trees
from itinera.forecasting.models import BOOSTING, FOREST
from itinera.forecasting.trees import (
    BoostingSettings,
    ForestSettings,
    add_tree_predictions,
    fit_trees,
)
from tests.comparing import physical_plan
from tests.test_growing import make_training_df, collect_sorted_by_id


def test_vectorized_predictions_match_spark_ml_without_model_conversion(
    spark, monkeypatch
):
    df = make_training_df(spark, 300).coalesce(2)
    settings = {
        FOREST: ForestSettings(trees=3, depth=4, min_leaf_rows=30, groves=2),
        BOOSTING: BoostingSettings(2),
    }
    with monkeypatch.context() as patch:
        patch.setattr(trees, "FEW_ROWS", 0)
        patch.setattr(
            trees, "as_model", lambda *_: pytest.fail("converted without need")
        )
        models = fit_trees(df, "abc", "y", settings).values()
        prediction_dfs = [add_tree_predictions(model, df, "guess") for model in models]
    for model, actual_df in zip(models, prediction_dfs, strict=True):
        expected_df = add_tree_predictions(PipelineModel(model.stages), df, "guess")
        assert (
            "ArrowEvalPython" in physical_plan(actual_df)
            and actual_df.dtypes == expected_df.dtypes
        )
        assert collect_sorted_by_id(actual_df) == pytest.approx(
            collect_sorted_by_id(expected_df), abs=1e-14
        )
