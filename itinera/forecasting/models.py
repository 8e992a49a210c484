"""The forecasting models compared in each suite, with their display names and prediction columns."""

from __future__ import annotations

from typing import NamedTuple


class Model(NamedTuple):
    """A forecasting model's display name, prediction column and approach, as used in the outputs."""

    name: str
    column: str
    approach: str


BASELINE_APPROACH = "Temporal baseline"
SUPERVISED_APPROACH = "Supervised forecasting with lag features"

PERSISTENCE = Model("Baseline Persistence", "baseline_persistence", BASELINE_APPROACH)
MOVING_AVERAGE = Model(
    "Baseline Moving Average", "baseline_moving_average", BASELINE_APPROACH
)
SARIMAX = Model("SARIMAX", "sarimax", "Statistical time-series model")
ADDITIVE = Model("Additive", "additive", "Additive time-series model")
FOREST = Model("Random Forest + lag features", "random_forest", SUPERVISED_APPROACH)
BOOSTING = Model(
    "Gradient Boosting + lag features", "gradient_boosting", SUPERVISED_APPROACH
)

BASELINES = (PERSISTENCE, MOVING_AVERAGE)
FULL_SUITE = (*BASELINES, SARIMAX, ADDITIVE, FOREST, BOOSTING)
MODELS_BY_NAME = {model.name: model for model in FULL_SUITE}
SHORT_SUITE = (
    PERSISTENCE._replace(name="Baseline A - naive persistence"),
    MOVING_AVERAGE._replace(name="Baseline B - moving average"),
    FOREST._replace(name="Random Forest"),
    BOOSTING._replace(name="Gradient Boosting"),
)
