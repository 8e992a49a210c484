"""Report which countries the per-country models must skip, and why. Skipped countries never raise an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from itinera.forecasting.models import ADDITIVE, SARIMAX, Model
from itinera.forecasting.splits import summarize_country_history
from itinera.sources.storage import stage

MIN_TRAIN_ROWS = 8

LIMITATION_COLUMNS = ("model", "country", "issue", "train_rows", "test_rows")


def summarize_dataset_history(dataset_df: DataFrame) -> DataFrame:
    """Apply ``summarize_country_history`` to a modelling dataset with a ``split`` column and stage the result."""
    return stage(
        summarize_country_history(
            dataset_df.groupBy("country", "period", "split").agg(
                count("*").alias("rows")
            )
        )
    )


def issue(model: Model) -> Column:
    """Return why the model cannot be fitted to a country in ``summarize_country_history``, or null if it can."""
    reason = when(col("train_rows") < MIN_TRAIN_ROWS, "insufficient history")
    return (
        reason.when(col("repeats_a_period"), "repeated month")
        if model == SARIMAX
        else reason
    )


def find_skipped_countries(
    history_df: DataFrame, models: Sequence[Model] = (SARIMAX, ADDITIVE)
) -> DataFrame:
    """Return one row per model and country that has hold-out rows but cannot be fitted."""
    issues = array(
        *(
            struct(lit(model.name).alias("model"), issue(model).alias("issue"))
            for model in models
        )
    )
    issues_df = history_df.filter(col("test_rows") > 0).select("*", inline(issues))
    return issues_df.dropna(subset="issue").select(*LIMITATION_COLUMNS)
