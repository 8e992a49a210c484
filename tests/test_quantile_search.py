"""Values are matched to intervals with an equi-join, regardless of the number of intervals per column."""

from __future__ import annotations

import math

from itinera.scale import quantiles
from itinera.scale.frames import literal_frame
from tests.comparing import assert_rows


def test_each_value_joins_its_containing_interval_once(spark):
    bounds = [(-math.inf, -1.7e308), (0.0, 5e-324), (1.0, 2.0), (1e306, 1.7e308)]
    values = [
        -math.inf,
        -1.7e308,
        -1.0,
        0.0,
        5e-324,
        0.5,
        1.0,
        1.5,
        2.0,
        3.0,
        1e307,
        1.7e308,
        math.inf,
    ]
    values_df = literal_frame(
        spark, [("x", value) for value in values], "column_name string, value double"
    )
    joined_df = quantiles._join_intervals(
        values_df, [("x", low, high, 2, 0, [0]) for low, high in bounds]
    )
    expected = [
        (value, low) for value in values for low, high in bounds if low <= value <= high
    ]
    assert_rows(joined_df.select("value", "low"), *expected)
