"""Tests that recursive forecasting avoids redundant scans of the market data."""

from __future__ import annotations

from datetime import date

from itinera.forecasting import outlook
from itinera.forecasting.trees import BoostingSettings
from tests.comparing import assert_rows


def test_market_is_aggregated_by_country_only_once(spark, monkeypatch):
    column_exprs = (
        "id AS row_seq",
        "if(id < 4, 'Ost', 'West') AS country",
        "add_months(date'2024-01-01', int(id)) AS month",
    )
    market_df = spark.range(0, 5, 1, 2).selectExpr(
        *column_exprs, "double(id * 3) AS demand_index"
    )
    calls = []
    for method_name in ("groupBy", "select"):
        original = getattr(market_df, method_name)
        monkeypatch.setattr(
            market_df,
            method_name,
            lambda *args, original=original: calls.append(args) or original(*args),
        )
    forecast_df = outlook.forecast_recursively(
        market_df, BoostingSettings(trees=1, depth=1), months=1
    )
    assert calls == [("country",)]
    expected = ("Ost", 1, date(2024, 5, 1), 9.0, 6.0), (
        "West",
        1,
        date(2024, 6, 1),
        12.0,
        12.0,
    )
    assert_rows(
        forecast_df.filter("boosted BETWEEN 3 AND 9").drop("boosted"), *expected
    )
