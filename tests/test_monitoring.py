"""Tests for forecast error metrics by month and by country."""

from __future__ import annotations

import math

import numpy as np
import pytest

from itinera.forecasting.models import PERSISTENCE, SARIMAX
from itinera.forecasting.monitoring import compute_monitoring_metrics
from itinera.plans import forecasts
from itinera.scale.frames import literal_frame
from tests import samples
from tests.comparing import assert_rows, assert_tables_equal


def test_model_is_compared_to_persistence_baseline_on_predicted_rows_only(spark):
    may, june = samples.month(4), samples.month(5)
    rows = [
        ("Ost", may, 10, 7, 11),
        ("Ost", june, 20, 24, 27),
        ("Ost", june, 0, 100, None),
        ("West", may, 5, 5, None),
    ]
    schema = "country string, period date, actual double, baseline_persistence double, sarimax double"
    report_df = compute_monitoring_metrics(
        literal_frame(spark, rows, schema), [SARIMAX, PERSISTENCE]
    )
    assert_rows(
        report_df.where("model = 'SARIMAX'").drop("model"),
        ("period", may, None, 2, 1, 1.0, 1.0, 10.0, -1.0, 3.0, False),
        ("period", june, None, 2, 1, 7.0, 7.0, 35.0, -7.0, 4.0, True),
        ("country", None, "Ost", 3, 2, 4.0, 5.0, 22.5, -4.0, math.sqrt(12.5), True),
        ("country", None, "West", 1, 0, None, None, None, None, None, None),
    )
    assert_rows(
        report_df.where("model != 'SARIMAX'").select("worse_than_naive"),
        *[(False,)] * 4,
    )


def test_group_metrics_roll_up_to_suite_metrics_and_stored_forecasts_are_reused(
    spark, awkward_dir, tmp_path
):
    report = forecasts.forecast_monitoring(
        spark, awkward_dir, tmp_path, samples.SMALL_SUITE_SETTINGS
    ).toArrow()
    assert_tables_equal(
        forecasts.forecast_monitoring(spark, str(tmp_path / "no sources"), tmp_path),
        report,
    )

    suite_pdf = (
        spark.read.parquet(f"{tmp_path}/reports/full_forecast_suite")
        .toPandas()
        .set_index("model")
    )
    metrics_pdf = report.to_pandas().query("n_pairs > 0")
    assert (metrics_pdf["bias"].abs() <= metrics_pdf["mae"] + 1e-9).all() and (
        metrics_pdf["mae"] <= metrics_pdf["rmse"] + 1e-9
    ).all()
    assert metrics_pdf.groupby(["model", "scope"]).ngroups == 12
    for (model, _), group in metrics_pdf.groupby(["model", "scope"]):
        mae, mse = np.average(
            [group["mae"], group["rmse"] ** 2], axis=1, weights=group["n_pairs"]
        )
        pooled_metrics = [group["n_pairs"].sum(), mae, math.sqrt(mse)]
        assert pooled_metrics == pytest.approx(
            suite_pdf.loc[model, ["n_pairs", "mae", "rmse"]].tolist()
        )
