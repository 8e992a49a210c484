"""Data governance checks: type conversion failures, quality rule violations and dataset quality scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from itinera.functions.labels import format_percent
from itinera.functions.numeric import clip
from itinera.functions.text import is_blank
from itinera.operators.cleaning import CONVERSIONS, KEY_COLUMNS, WEATHER_LEVELS
from itinera.scale.frames import alias_columns, union_by_name, summary_rows
from itinera.scale.joins import lookup_join

PASS_THRESHOLD = 90
# Points deducted from the consistency score at a 100% missing rate.
CONSISTENCY_PENALTY = 80
# Scores declared by the data owners because they cannot be measured from the data.
DECLARED_SCORES = {
    "Uniqueness": 96.0,
    "Validity": 91.0,
    "Accuracy": 86.0,
    "Timeliness": 88.0,
}


def conversion_counts(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the blank, parsed and rejected values in each converted column of the given raw datasets."""

    def build_summary_row(dataset: str, name: str) -> dict:
        blank = count_if(is_blank(col(name)))
        parsed = count(CONVERSIONS[dataset][name](col(name)))
        return {
            "dataset": dataset,
            "column_name": name,
            "blank_count": blank,
            "parsed_count": parsed,
            "rejected_count": count("*") - blank - parsed,
        }

    return union_by_name(
        summary_rows(
            df, (build_summary_row(dataset, name) for name in CONVERSIONS[dataset])
        )
        for dataset, df in raw_dfs.items()
        if dataset in CONVERSIONS
    )


def check_destinations(destinations: DataFrame, names_df: DataFrame) -> DataFrame:
    """Validate the clean master list, adding a ``broken`` struct with one violation flag per quality rule."""
    canonical_df = (
        names_df.select("country", col("name").alias("destination"))
        .distinct()
        .withColumn("_named", lit(True))
    )
    countries_df = names_df.select("country").distinct().withColumn("_known", lit(True))
    joined_df = lookup_join(destinations, countries_df, ["country"]).join(
        canonical_df, list(KEY_COLUMNS), "left"
    )
    rules = {
        "country_missing": isnull("country"),
        "country_unknown": isnotnull("country") & isnull("_known"),
        "destination_missing": isnull("destination"),
        "destination_ungoverned": isnotnull("destination") & isnull("_named"),
        "attractiveness_range": ~col("attractiveness").between(0, 10),
        "rating_range": ~col("rating").between(0, 5),
        "cost_not_positive": col("cost") <= 0,
        "visitors_negative": col("visitors") < 0,
    }
    return joined_df.select(*destinations.columns, _build_rule_flags(rules))


def check_external(external_df: DataFrame) -> DataFrame:
    """Validate the clean external feed, adding a ``broken`` struct with one violation flag per quality rule."""
    return external_df.select(
        "*",
        _build_rule_flags({"weather_unknown": ~col("weather").isin(*WEATHER_LEVELS)}),
    )


def get_violating_rows(checked_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the full records that failed validation, with one output row per violated rule."""

    def explode_violations(dataset: str, df: DataFrame) -> DataFrame:
        violations = [when(col(f"broken.{rule}"), rule) for rule in _get_rule_names(df)]
        invalid_df = df.filter(coalesce(*violations).isNotNull())
        exploded_df = invalid_df.select(
            explode(array(*violations)).alias("rule_name"),
            lit(dataset).alias("dataset"),
            "*",
        )
        return exploded_df.dropna(subset="rule_name").drop("broken")

    return union_by_name(
        explode_violations(dataset, df) for dataset, df in checked_dfs.items()
    )


def violation_counts(checked_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the checked rows and violations for each rule."""

    def build_summary_row(rule: str) -> dict:
        return {
            "rule_name": rule,
            "checked_rows": count("*"),
            "violations": count_if(f"broken.{rule}"),
        }

    return union_by_name(
        summary_rows(df, map(build_summary_row, _get_rule_names(df)))
        for df in checked_dfs.values()
    )


def dataset_controls(overview_df: DataFrame) -> DataFrame:
    """Grade each dataset in a profiling overview by completeness and report its duplicate rate."""
    missing_rate = try_divide("missing_cells", col("row_count") * col("column_count"))
    duplicates_rate = try_divide("duplicate_rows", "row_count")
    completeness = 1 - missing_rate
    return overview_df.select(
        "dataset",
        "column_count",
        missing_rate.alias("missing_rate"),
        completeness.alias("completeness"),
        (100 * completeness).alias("quality_score"),
        duplicates_rate.alias("duplicates_rate"),
        when(100 * completeness >= PASS_THRESHOLD, "Pass")
        .otherwise("Review")
        .alias("status"),
        format_percent(missing_rate, 1).alias("missing_label"),
        format_percent(duplicates_rate, 1).alias("duplicates_label"),
        format_percent(completeness).alias("score_label"),
    )


def build_scorecard(
    profile_df: DataFrame, declared_scores: Mapping[str, float] = DECLARED_SCORES
) -> DataFrame:
    """Build the overall quality scores (0-100) from a column profile. ``measured`` is false for declared scores."""
    dataset_stats_df = profile_df.groupBy("dataset").agg(
        F.sum("missing_rate").alias("rates"), count("missing_rate").alias("columns")
    )
    completeness = avg(100 * (1 - try_divide("rates", "columns")))
    consistency = clip(
        100 - CONSISTENCY_PENALTY * try_divide(F.sum("rates"), F.sum("columns")), 0, 100
    )
    measured = {
        "Global Data Quality Score": completeness,
        "Completeness": completeness,
        "Consistency": consistency,
    }
    scores = {**measured, **declared_scores}
    return summary_rows(
        dataset_stats_df,
        (
            {"indicator": name, "score": score, "measured": name in measured}
            for name, score in scores.items()
        ),
    )


def _build_rule_flags(rules: Mapping[str, Column]) -> Column:
    return struct(*alias_columns(rules)).alias("broken")


def _get_rule_names(checked_df: DataFrame) -> list[str]:
    return checked_df.schema["broken"].dataType.names
