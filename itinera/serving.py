"""Dashboard pages, served solely from a stored run and cached in executor memory."""

from __future__ import annotations

import uuid
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from itinera.forecasting import suites
from itinera.functions.numeric import total
from itinera.operators import dashboard, governance, publish, recommend
from itinera.operators.gold import GOLD_COLUMNS
from itinera.operators.selections import Selections
from itinera.scale.frames import literal_frame, alias_columns, materialize_report
from itinera.session import run_concurrently
from itinera.sources.layers import GOLD, REPORTS, Layers
from itinera.sources.tables import SourceError

Page = dict[str, DataFrame]

_QUALITY_COLUMNS = {
    publish.QUALITY_SUMMARY: publish.RATE_COLUMNS,
    publish.DATASET_OVERVIEW: publish.OVERVIEW_COLUMNS,
}


class StoredRunReader:
    """Thread-safe reader of an output folder, usable from the session that wrote it or any other.

    Each page is a dict of DataFrames by name. Cleaning, scoring, selection and training are not rerun, so pages
    reflect the settings of the stored run and need no source data. The first request caches the current release.
    Later requests only check for a newer complete release or batch run, which then replaces it. Until then the cached
    release is served, so a page never mixes versions. A page whose tables are missing raises ``SourceError``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._layers = Layers(spark, output_dir)
        self._lock = Lock()
        self._edition: tuple | None = None
        self._release: CachedRelease | None = None

    def __enter__(self) -> StoredRunReader:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def release(self) -> CachedRelease:
        """Return the latest complete release, cached. Use one such object for pages that must be consistent."""
        with self._lock:
            version = publish.get_output_version(self._layers)
            if version != self._edition and publish.is_servable(self._layers):
                self._replace(CachedRelease(self._layers))
            if not self._release:
                raise SourceError(
                    f"{self._layers.root} holds no complete run or release"
                )
            self._edition = version
            return self._release

    def close(self) -> None:
        """Unpersist the cached release. The next page request reloads it."""
        with self._lock:
            self._replace(None)

    def overview_page(self) -> Page:
        """See ``CachedRelease.overview_page``."""
        return self.release().overview_page()

    def quality_page(self) -> Page:
        """See ``CachedRelease.quality_page``."""
        return self.release().quality_page()

    def forecast_page(self) -> Page:
        """See ``CachedRelease.forecast_page``."""
        return self.release().forecast_page()

    def recommendation_page(self) -> Page:
        """See ``CachedRelease.recommendation_page``."""
        return self.release().recommendation_page()

    def headlines(self) -> DataFrame:
        """See ``CachedRelease.headlines``."""
        return self.release().headlines()

    def _replace(self, release: CachedRelease | None) -> None:
        if self._release:
            self._release.free()
        self._release, self._edition = release, None


class CachedRelease:
    """The serving tables of an output folder's current release, cached on the executors.

    Tables spill to disk under memory pressure, and partitions lost with an executor are reread from the release.
    Releases contain no forecasts, and streaming releases also lack quality reports; these are loaded from the
    folder's batch run if it is complete.
    """

    def __init__(self, layers: Layers):
        self._spark, self._cached = layers.spark, []
        release = publish.current_release(layers)
        stores = [release] if publish.has_unfinished_run(layers) else [release, layers]
        loaders = {
            "gold": lambda: self._kept(
                release.read(GOLD, publish.GOLD_TABLE, GOLD_COLUMNS)
            ),
            "advice": partial(self._load_advice, release),
            "quality": partial(self._load_quality, stores),
            "forecasts": partial(self._load_forecasts, stores[-1]),
        }
        self._gold, recommendation_dfs, self._quality, self._forecasts = (
            run_concurrently(self._spark, loaders).values()
        )
        self._planned, self._plan = recommendation_dfs
        empty_df = literal_frame(self._spark, [], "country string, period date")
        date_ranges = suites.get_forecast_date_ranges(
            self._forecasts.predictions if self._forecasts else empty_df
        )
        # Precompute these two: they stage data in the shared folder, which a page request should avoid.
        precompute_jobs = {
            "filter_options": lambda: self._kept(
                dashboard.filter_options(self._gold, date_ranges)
            ),
            "country_summary": lambda: self._kept(
                dashboard.country_summary(dashboard.default_view(self._gold))
            ),
        }
        self._options, self._countries = run_concurrently(
            self._spark, precompute_jobs
        ).values()

    def planned(self) -> DataFrame:
        """Return the recommendations with their planned budgets."""
        return self._planned

    def select(self, selections: DataFrame) -> Selections:
        """Apply any number of dashboard filter ``selections`` to the cached gold table."""
        return Selections(selections, self._gold)

    def free(self) -> None:
        """Unpersist the cached tables. Pages already returned still work by reading the release's files."""
        for df in reversed(self._cached):
            df.unpersist()

    def overview_page(self) -> Page:
        """Return the filter options, executive KPIs, country summary for the demand map, and top destinations."""
        view_df = dashboard.default_view(self._gold)
        return {
            "filter_options": self._options,
            "executive_kpis": dashboard.executive_kpis(view_df, self._plan),
            "country_summary": self._countries,
            "top_destinations": dashboard.top_destinations(view_df),
        }

    def quality_page(self) -> Page:
        """Return the data quality scorecard and the grade of each dataset."""
        if not self._quality:
            raise SourceError("No quality reports are stored")
        return {
            "governance_scorecard": governance.build_scorecard(
                self._quality[publish.QUALITY_SUMMARY]
            ),
            "dataset_controls": governance.dataset_controls(
                self._quality[publish.DATASET_OVERVIEW]
            ),
        }

    def forecast_page(self) -> Page:
        """Return the best model's forecasts against actual demand, and the ranking of all models."""
        if not self._forecasts:
            raise SourceError("No forecasts are stored")
        return {
            "best_forecast_view": self._forecasts.view(),
            "model_comparison": self._forecasts.performance,
        }

    def recommendation_page(self) -> Page:
        """Return the cards for the top recommendations, overall and per country."""
        return {"recommendation_cards": dashboard.recommendation_cards(self._planned)}

    def headlines(self) -> DataFrame:
        """Return a single row with the key metrics of all four pages."""
        tables = (
            self.overview_page()
            | self.quality_page()
            | self.forecast_page()
            | self.recommendation_page()
        )
        scope = col("scope")
        indicator = col("indicator")
        score = col("score")
        is_best = col("is_best")
        kpis = (
            "destination_count",
            "forecasted_demand",
            "average_score",
            "marketing_budget",
        )
        metrics = {
            "executive_kpis": {name: F.max(name) for name in kpis},
            "recommendation_cards": {
                "card_count": count_if(scope == "country"),
                "top_cards_budget": total(
                    when(scope == "overall", col("planned_budget"))
                ),
            },
            "governance_scorecard": {
                "global_quality_score": F.max(
                    when(indicator == "Global Data Quality Score", score)
                ),
                "consistency_score": F.max(when(indicator == "Consistency", score)),
            },
            "dataset_controls": {
                "datasets_passed": count_if(col("status") == "Pass").cast("int")
            },
            "best_forecast_view": {"forecast_rows": count("*")},
            "model_comparison": {"best_model": max_by("model", is_best)}
            | {name: max_by(name, is_best) for name in ("mae", "rmse", "mape")},
        }
        subqueries = {
            name: tables[name].agg(struct(*alias_columns(aggs))).scalar()
            for name, aggs in metrics.items()
        }
        summary_df = materialize_report(
            self._spark.range(1).select(*alias_columns(subqueries))
        )
        return summary_df.select(*(f"{name}.*" for name in subqueries))

    def _load_advice(self, release: Layers) -> tuple[DataFrame, DataFrame]:
        recommendations_df = self._kept(
            release.read(
                GOLD, publish.RECOMMENDATIONS, recommend.RECOMMENDATION_COLUMNS
            )
        )
        budget = recommend.portfolio_budget(recommendations_df)
        return recommend.with_planned_budget(recommendations_df, budget), self._kept(
            recommend.budget_plan(recommendations_df, budget)
        )

    def _load_quality(self, stores: list[Layers]) -> Page | None:
        for store in stores:
            if all(store.has(REPORTS, name) for name in _QUALITY_COLUMNS):
                return {
                    name: self._kept(store.read(REPORTS, name, columns))
                    for name, columns in _QUALITY_COLUMNS.items()
                }
        return None

    def _load_forecasts(self, store: Layers) -> suites.Forecasts | None:
        if not suites.Forecasts.are_stored(store):
            return None
        forecasts = suites.Forecasts.read(store)
        return suites.Forecasts(
            self._kept(forecasts.predictions),
            self._kept(forecasts.performance),
            forecasts.best,
        )

    def _kept(self, df: DataFrame) -> DataFrame:
        """Eagerly cache a DataFrame. Identical plans share a cache entry, so a unique no-op filter keeps it private."""
        cached_df = df.filter(lit(uuid.uuid4().hex).isNotNull()).persist()
        self._cached.append(cached_df)
        cached_df.count()
        return cached_df
