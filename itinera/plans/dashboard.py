"""Dashboard queries for the default view and for a table of saved filter selections.

Given the ``output_dir`` of a batch run, each plan reads the tables stored there instead of rebuilding them from source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from itinera.forecasting.suites import (
    Forecasts,
    SuiteSettings,
    get_forecast_date_ranges,
)
from itinera.functions.numeric import total
from itinera.operators import dashboard, publish, recommend
from itinera.operators.downloads import export_selections
from itinera.operators.selections import Selections, filter_forecasts
from itinera.plans.batch import store_page_tables
from itinera.plans.forecasts import (
    DEFAULT_SETTINGS,
    model_tag,
    settings_tag,
    read_or_build_forecasts,
)
from itinera.plans.scoring import gold_signals, gold_table
from itinera.plans.series import baseline_forecasts, series_history
from itinera.scale.frames import union_by_name
from itinera.serving import StoredRunReader
from itinera.sources.layers import Layers
from itinera.sources.tables import (
    has_sources,
    read_datasets,
    read_destination_names,
    read_table,
    source_paths,
    get_persistent_folder,
)


def stored_run_dashboard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_per_country: int = 3,
    settings: SuiteSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the headline metrics of all four pages from a stored run, building it first if it is missing or stale.

    If the sources no longer exist, a complete run with the same settings is served as is. Without ``output_dir``, the
    run is stored in the shared directory for reuse by later sessions.
    """
    config_tag = f"{settings_tag(spark, settings)}-{max_per_country}"
    layers = Layers(
        spark,
        output_dir or get_persistent_folder(spark, "dashboard", source_dir, config_tag),
    )
    stored_tag = publish.run_tag(layers) or ""
    if has_sources(spark, source_dir) or not stored_tag.endswith(config_tag):
        raw_datasets = read_datasets(spark, source_dir)
        destination_names = read_destination_names(spark, source_dir)
        expected_tag = (
            f"{model_tag(spark, source_paths(source_dir), settings)}-{max_per_country}"
        )
        if stored_tag != expected_tag:
            with publish.tagged_run(layers, expected_tag):
                store_page_tables(
                    layers, raw_datasets, destination_names, settings, max_per_country
                )
    with StoredRunReader(spark, layers.root) as reader:
        return reader.headlines()


def filter_options(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the sorted country filter options with each country's data availability and the selectable date range."""
    layers = Layers(spark, output_dir)
    has_forecasts = Forecasts.are_stored(layers)
    date_ranges = (
        get_forecast_date_ranges(Forecasts.read(layers).predictions)
        if has_forecasts
        else series_history(spark, source_dir)
    )
    return dashboard.filter_options(_gold(spark, source_dir, output_dir), date_ranges)


def country_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each country's expected demand, growth and mean priority for the demand map, with the top ten ranked."""
    return dashboard.country_summary(
        dashboard.default_view(_gold(spark, source_dir, output_dir))
    )


def executive_kpis(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a single row with the four headline KPIs, as numbers and as compact labels."""
    gold, recommendations = _get_gold_and_recommendations(spark, source_dir, output_dir)
    return dashboard.executive_kpis(
        dashboard.default_view(gold), recommend.budget_plan(recommendations)
    )


def top_destinations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top eight weather-safe destinations by priority across all countries."""
    return dashboard.top_destinations(
        dashboard.default_view(_gold(spark, source_dir, output_dir))
    )


def recommendation_cards(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five recommendations overall and per country, with display labels and totals for each list."""
    _, recommendations = _get_gold_and_recommendations(spark, source_dir, output_dir)
    return dashboard.recommendation_cards(
        recommend.with_planned_budget(recommendations)
    )


def selection_destinations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the destinations that match each selection's country, weather and category filters."""
    return Selections(
        _selections(spark, source_dir), _gold(spark, source_dir, output_dir)
    ).destinations()


def selection_recommendations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the recommendations that match each selection's filters and fit within its budget."""
    gold, recommendations = _get_gold_and_recommendations(spark, source_dir, output_dir)
    return Selections(_selections(spark, source_dir), gold).recommendations(
        recommend.with_planned_budget(recommendations)
    )


def selection_countries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each selection's matching destinations by country for the demand map."""
    return Selections(
        _selections(spark, source_dir), _gold(spark, source_dir, output_dir)
    ).countries()


def selection_top_destinations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each selection's top eight matching destinations by priority."""
    return Selections(
        _selections(spark, source_dir), _gold(spark, source_dir, output_dir)
    ).top_destinations()


def selection_overview(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the headline KPIs for each selection's destinations and funded recommendations."""
    gold, recommendations = _get_gold_and_recommendations(spark, source_dir, output_dir)
    return Selections(_selections(spark, source_dir), gold).overview(
        recommend.with_planned_budget(recommendations)
    )


def selection_cards(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each selection's top five funded recommendations, overall and per country, with totals."""
    gold, recommendations = _read_or_build_published(
        Layers(spark, output_dir), source_dir
    )
    return Selections(_selections(spark, source_dir), gold).cards(
        recommend.with_planned_budget(recommendations)
    )


def selection_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the holdout rows for each selection's countries and date range, with both baseline forecasts."""
    return filter_forecasts(
        _selections(spark, source_dir), baseline_forecasts(spark, source_dir)
    )


def selection_forecast_view(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: SuiteSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the best model's holdout forecasts and errors for each selection's countries and date range."""
    forecasts = read_or_build_forecasts(Layers(spark, output_dir), source_dir, settings)
    return filter_forecasts(
        _selections(spark, source_dir), forecasts.view_with_errors()
    )


def selection_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each selection's destinations and funded recommendations as CSV, and return an export summary."""
    layers = Layers(spark, output_dir)
    selections = _selections(spark, source_dir)
    gold, recommendations = _read_or_build_published(layers, source_dir)
    tables = Selections(selections, gold).downloads(
        recommend.with_planned_budget(recommendations)
    )
    return union_by_name(
        export_selections(layers, name, df, selections) for name, df in tables.items()
    )


def dashboard_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the default view of the stored gold table and recommendations as CSV, and summarize both files."""
    layers = Layers(spark, output_dir)
    gold, recommendations = _read_or_build_published(layers, source_dir)
    exports = {
        "gold_data": dashboard.default_view(gold),
        "recommendations": recommend.filter_funded(recommendations),
    }
    return union_by_name(
        layers.export(name, df).agg(
            lit(name).alias("export_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            total("marketing_priority").alias("priority_sum"),
        )
        for name, df in exports.items()
    )


def _gold(spark: SparkSession, source_dir: str, output_dir: str | None) -> DataFrame:
    stored_gold = publish.read_gold(publish.current_release(Layers(spark, output_dir)))
    return gold_table(spark, source_dir) if stored_gold is None else stored_gold


def _get_gold_and_recommendations(
    spark: SparkSession, source_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the gold table and its recommendations. Nothing is written unless ``output_dir`` is set."""
    if output_dir:
        return _read_or_build_published(Layers(spark, output_dir), source_dir)
    gold = gold_table(spark, source_dir)
    return gold, recommend.recommend(gold)


def _read_or_build_published(
    layers: Layers, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the published gold table and recommendations, building and writing either one if it is missing."""
    release = publish.current_release(layers)
    gold = publish.read_gold(release)
    recommendations = publish.read_recommendations(release)
    if gold is None:
        gold = publish.store_gold(release, gold_signals(layers.spark, source_dir))
    return gold, (
        publish.store_recommendations(release, gold)
        if recommendations is None
        else recommendations
    )


def _selections(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "dashboard_selections")
