"""The preprocessor is fitted on training data only, and transforms new rows identically after save and load."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, format_string

from itinera.forecasting.preprocessor import FEATURES_COLUMN, Preprocessor
from itinera.plans import series
from itinera.scale.frames import literal_frame
from itinera.session import run_concurrently
from tests import samples
from tests.comparing import assert_rows, assert_tables_equal, physical_plan

SCHEMA = "id int, country string, x double, flat int, void double"
# The null in x is imputed with the median 2, giving a mean of 3 and a population standard deviation of sqrt(8).
TRAIN_ROWS = [
    (1, "a", 0, 7, None),
    (2, "a", 2, 7, None),
    (3, "É", 2, 7, None),
    (4, "Z", None, 7, None),
]
TRAIN_ROWS += [(5, "Z", 3, 7, None), (6, None, 9, 7, None)]
TEST_ROWS = [
    (1, "É", 11.0, 9, 5.0),
    (2, "Unseen", 3.0, 7, None),
    (3, None, None, None, None),
]
SQRT_8 = math.sqrt(8)


@pytest.fixture(scope="module")
def fitted(spark) -> Preprocessor:
    return Preprocessor.fit(
        literal_frame(spark, TRAIN_ROWS, SCHEMA), ["x", "flat", "void"]
    )


def collect_feature_vectors(preprocessor: Preprocessor, session) -> np.ndarray:
    rows = (
        preprocessor.transform(literal_frame(session, TEST_ROWS, SCHEMA))
        .orderBy("id")
        .collect()
    )
    assert [tuple(row)[:-1] for row in rows] == TEST_ROWS
    return np.array([row[FEATURES_COLUMN].toArray() for row in rows])


def test_imputation_scaling_and_one_hot_encoding(spark, fitted):
    expected = [
        [8 / SQRT_8, 2, math.nan, 0, 0, 1],
        [0, 0, math.nan, 0, 0, 0],
        [-1 / SQRT_8, 0, math.nan, 1, 0, 0],
    ]
    assert (fitted.usual_country, fitted.vector_size) == ("Z", 6)
    assert np.allclose(collect_feature_vectors(fitted, spark), expected, equal_nan=True)
    last_row_df = fitted.transform(literal_frame(spark, TEST_ROWS[2:], SCHEMA))
    entries = [
        (0, "x", -1 / SQRT_8),
        (1, "flat", 0.0),
        (2, "void", None),
        (3, "country_Z", 1.0),
    ]
    assert_rows(
        fitted.entries(last_row_df, ["id"]), *((3, *entry, 6) for entry in entries)
    )


def test_loaded_preprocessor_transforms_identically_in_another_session(
    spark, strained, fitted, tmp_path
):
    model_dir = str(tmp_path / "preprocessor")
    assert Preprocessor.saved_tag(spark, model_dir) is None
    fitted.save(model_dir, "first")
    fitted.save(model_dir, "second")
    loaded = Preprocessor.load(strained, model_dir)
    assert Preprocessor.saved_tag(strained, model_dir) == "second"
    assert all(model_dir in path for path in loaded.slots.inputFiles())
    assert np.array_equal(
        collect_feature_vectors(loaded, strained),
        collect_feature_vectors(fitted, spark),
        equal_nan=True,
    )


def test_spark_ml_can_train_on_feature_vectors(spark):
    rows = [
        (country, x, 3.0 * x + intercept)
        for country, intercept in (("a", 0), ("b", 50))
        for x in range(5)
    ]
    train_df = literal_frame(spark, rows, "country string, x int, label double")
    features_df = Preprocessor.fit(train_df, ["x"]).transform(train_df)
    assert (
        LinearRegression(fitIntercept=False)
        .fit(features_df)
        .summary.rootMeanSquaredError
        < 1e-6
    )


def test_high_cardinality_countries_keep_plan_small_and_avoid_python_udfs(spark):
    train_df = spark.range(200_000).select(
        format_string("c%06d", "id").alias("country"), col("id").alias("x")
    )
    features_df = Preprocessor.fit(train_df, ["x"]).transform(
        train_df.filter("x = 199999")
    )
    vector = features_df.first()[FEATURES_COLUMN]
    plan = physical_plan(features_df)
    assert (vector.size, vector.indices.tolist()) == (200_001, [0, 200_000])
    assert len(plan) + len(features_df.schema.json()) < 20_000 and "Python" not in plan


def test_model_inputs_refits_only_when_input_changes(spark, tmp_path, monkeypatch):
    original_fit, fit_calls = Preprocessor.fit, []
    monkeypatch.setattr(
        Preprocessor,
        "fit",
        lambda train: fit_calls.append(train) or original_fit(train),
    )

    def run():
        return series.model_inputs(spark, f"{tmp_path}/in", tmp_path / "out").toArrow()

    samples.write_sources(
        tmp_path / "in", market_signals=samples.make_monthly_market_rows(Ost=range(12))
    )
    assert_tables_equal(run(), run())
    assert len(fit_calls) == 1
    samples.write_sources(
        tmp_path / "in",
        market_signals=samples.make_monthly_market_rows(Ost=range(12), West=range(12)),
    )
    assert set(run()["vector_size"].to_pylist()) == {30} and len(fit_calls) == 2


def test_concurrent_jobs_share_one_saved_preprocessor(spark, tmp_path, monkeypatch):
    source_dir = samples.write_sources(
        tmp_path,
        market_signals=samples.make_monthly_market_rows(Ost=list(range(100, 120))),
    )
    saved_dirs, original_save = [], Preprocessor.save

    def save_spy(preprocessor, folder, tag):
        saved_dirs.append(folder)
        original_save(preprocessor, folder, tag)

    def count_model_inputs() -> int:
        return series.model_inputs(spark, source_dir).count()

    monkeypatch.setattr(Preprocessor, "save", save_spy)
    first, second = run_concurrently(
        spark, {"first": count_model_inputs, "second": count_model_inputs}
    ).values()
    assert first == second > 0 and len(saved_dirs) == 1
