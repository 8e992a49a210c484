"""Tests that quantiles and bins of large inputs are exact and computed without unpivoting."""

from __future__ import annotations

import math

import numpy as np
import pytest

from itinera.forecasting.binning import FeatureBins
from itinera.scale import histograms, quantiles
from itinera.scale.frames import literal_frame


def test_exact_quantiles_do_not_unpivot_large_inputs(strained, monkeypatch):
    monkeypatch.setattr(quantiles, "_FEW_VALUES", 100, raising=False)
    monkeypatch.setattr(
        quantiles, "long_values", lambda *_: pytest.fail("one row per cell")
    )
    extremes = [-math.inf, -1.7e308, -0.0, 0.0, 5e-324, 1.7e308, math.inf]
    wide_values = [*extremes, *np.random.default_rng(0).normal(size=250).tolist()]
    tied_values = [float(n % 3) for n in range(257)]
    rows = zip(
        [*wide_values, None, math.nan], [*tied_values, math.nan, None], [None] * 259
    )
    df = literal_frame(
        strained, rows, "wide double, tied double, empty double"
    ).repartition(2)
    ranks = [0, 1, 77, 128, 255, 256]
    actual = quantiles.exact_quantiles(df, df.columns, [rank / 256 for rank in ranks])
    expected = {
        name: [sorted(values)[rank] for rank in ranks]
        for name, values in (("wide", wide_values), ("tied", tied_values))
    }
    assert actual == {**expected, "empty": [None] * len(ranks)}


def test_bin_sizes_match_bucketizer(spark):
    df = spark.range(0, 100, 1, 2).selectExpr("double(id % 10) AS x")
    bins = FeatureBins({"x": [0.0, 2.0, 2.5, 9.0]})
    bin_counts = bins._bucketizer().transform(df).groupBy("__bin_x").count().collect()
    assert bins._sizes(df) == {("x", bin_index): size for bin_index, size in bin_counts}


def test_fitting_bins_scans_input_once_and_leaves_nothing_cached(strained, monkeypatch):
    monkeypatch.setattr(quantiles, "_FEW_VALUES", 100)
    monkeypatch.setattr(histograms, "_PIECE_VALUES", 70, raising=False)
    sc = strained.sparkContext
    rows_read = sc.accumulator(0)
    cached_before = set(sc._jsc.getPersistentRDDs())

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = strained.range(0, 401, 1, 2).selectExpr(
        "pow(id, 8) AS steep", "double(id % 4) AS tied"
    )
    bins = FeatureBins.fit_all(df.mapInArrow(count_rows, df.schema), df.columns, [4])[4]
    assert bins.cuts == {"steep": [100.0**8, 200.0**8, 300.0**8], "tied": [1.0, 2.0]}
    assert rows_read.value == 401 and set(sc._jsc.getPersistentRDDs()) <= cached_before
