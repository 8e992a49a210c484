"""Read and write the processed and gold layers. Batch and streaming jobs share this storage layout."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from itinera.operators.cleaning import CLEAN_COLUMNS
from itinera.operators.gold import GOLD_COLUMNS, priority_order, score
from itinera.operators.profiling import column_profile, overview
from itinera.operators.recommend import (
    MAX_PER_COUNTRY,
    RECOMMENDATION_COLUMNS,
    TOTAL_BUDGET,
    recommend,
)
from itinera.scale.frames import literal_frame
from itinera.session import run_concurrently
from itinera.sources.layers import GOLD, PROCESSED, REPORTS, Layers
from itinera.sources.storage import (
    OwnedFolders,
    get_completion_time_ms,
    is_folder,
    list_subfolders,
)

CLEAN_TABLES = {dataset: f"clean_{dataset}" for dataset in CLEAN_COLUMNS}
GOLD_TABLE = "gold_table"
RECOMMENDATIONS = "recommendations"
QUALITY_SUMMARY = "quality_summary"
RATE_COLUMNS = ("dataset", "missing_rate")
DATASET_OVERVIEW = "dataset_overview"
SOURCE_AUDIT = "source_audit"
OVERVIEW_COLUMNS = (
    "dataset",
    "row_count",
    "column_count",
    "duplicate_rows",
    "missing_cells",
)

_RUN_TAG = "run_tag"
RELEASES = "releases"
# Number of releases to retain besides the latest, since readers may still be using them.
_RETAINED_PREVIOUS_RELEASES = 2


def write_clean_tables(
    layers: Layers, clean_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the five clean datasets and return DataFrames backed by the written tables."""
    stored_dfs = layers.write_all(
        PROCESSED,
        {table: clean_dfs[dataset] for dataset, table in CLEAN_TABLES.items()},
    )
    return {dataset: stored_dfs[table] for dataset, table in CLEAN_TABLES.items()}


def read_clean_tables(layers: Layers) -> dict[str, DataFrame] | None:
    """Read the five clean datasets, or return None if any is missing."""
    if not all(layers.has(PROCESSED, table) for table in CLEAN_TABLES.values()):
        return None
    return {
        dataset: layers.read(PROCESSED, table, CLEAN_COLUMNS[dataset])
        for dataset, table in CLEAN_TABLES.items()
    }


def write_quality_reports(
    layers: Layers, clean_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Write the data quality reports for the clean datasets and return the column profile."""
    return layers.write_all(REPORTS, build_quality_reports(clean_dfs))[QUALITY_SUMMARY]


def build_quality_reports(clean_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the reports for the data quality page, keyed by table name."""
    return {
        QUALITY_SUMMARY: column_profile(clean_dfs.items()),
        DATASET_OVERVIEW: overview(clean_dfs),
    }


def store_gold(layers: Layers, destination_signals: DataFrame) -> DataFrame:
    """Score the destinations and write the gold table in priority order."""
    return layers.write(
        GOLD, GOLD_TABLE, score(destination_signals).orderBy(*priority_order())
    )


def read_gold(layers: Layers) -> DataFrame | None:
    """Read the gold table, or return None if it does not exist."""
    return (
        layers.read(GOLD, GOLD_TABLE, GOLD_COLUMNS)
        if layers.has(GOLD, GOLD_TABLE)
        else None
    )


def store_recommendations(
    layers: Layers,
    gold: DataFrame,
    max_per_country: int = MAX_PER_COUNTRY,
    total_budget: float = TOTAL_BUDGET,
) -> DataFrame:
    """Select the destinations to promote and write them in priority order."""
    recommendations_df = recommend(gold, max_per_country, total_budget)
    return layers.write(
        GOLD, RECOMMENDATIONS, recommendations_df.orderBy(*priority_order())
    )


def read_recommendations(layers: Layers) -> DataFrame | None:
    """Read the recommendations table, or return None if it does not exist."""
    return (
        layers.read(GOLD, RECOMMENDATIONS, RECOMMENDATION_COLUMNS)
        if layers.has(GOLD, RECOMMENDATIONS)
        else None
    )


@contextmanager
def tagged_run(layers: Layers, tag: str) -> Iterator[None]:
    """Clear the output folder's run tag on entry and set it to ``tag`` only if the block succeeds."""
    layers.write(REPORTS, _RUN_TAG, literal_frame(layers.spark, [[None]], "tag string"))
    yield
    layers.write(REPORTS, _RUN_TAG, literal_frame(layers.spark, [[tag]], "tag string"))


def run_tag(layers: Layers) -> str | None:
    """Return the tag of the completed run in the output folder, or None if there is none."""
    return (
        layers.read(REPORTS, _RUN_TAG, ["tag"]).first().tag
        if layers.has(REPORTS, _RUN_TAG)
        else None
    )


class ReleasePublisher:
    """Atomically publishes the gold table and recommendations, for jobs that run alongside concurrent readers.

    Each release is a new, numbered output folder. It becomes visible once its last table, the recommendations, is
    fully written.
    """

    def __init__(self, layers: Layers):
        self._layers = layers
        self._own = OwnedFolders(layers.spark)

    def publish(
        self,
        destination_signals: DataFrame,
        reports: Mapping[str, DataFrame] | None = None,
        max_per_country: int = MAX_PER_COUNTRY,
    ) -> None:
        """Score the destinations, publish both tables with any reports, and delete this writer's expired releases."""
        versions = _list_release_numbers(self._layers)
        release_dir = self._own.claim(
            self._layers.path(RELEASES, str(max(versions, default=0) + 1))
        )
        release = Layers(self._layers.spark, release_dir)
        write_tasks = {
            GOLD: partial(store_gold, release, destination_signals),
            REPORTS: partial(release.write_all, REPORTS, reports or {}),
        }
        store_recommendations(
            release, run_concurrently(release.spark, write_tasks)[GOLD], max_per_country
        )
        self._own.remove(
            self._layers.path(RELEASES, str(version))
            for version in versions[_RETAINED_PREVIOUS_RELEASES:]
        )


def current_release(layers: Layers) -> Layers:
    """Return the latest complete release, or ``layers`` if there is none or a batch run has superseded it."""
    spark = layers.spark
    for version in _list_release_numbers(layers):
        release = Layers(spark, layers.path(RELEASES, str(version)))
        if released_at := get_completion_time_ms(
            spark, release.path(GOLD, RECOMMENDATIONS)
        ):
            return (
                release
                if released_at
                >= get_completion_time_ms(spark, layers.path(GOLD, GOLD_TABLE))
                else layers
            )
    return layers


def is_servable(layers: Layers) -> bool:
    """Return whether the output folder has a complete release, or a gold layer with no unfinished batch run."""
    release = current_release(layers)
    return release is not layers or (
        layers.has(GOLD, RECOMMENDATIONS) and not has_unfinished_run(layers)
    )


def has_unfinished_run(layers: Layers) -> bool:
    """Return whether a batch run is overwriting the output tables or was interrupted while doing so."""
    return (
        is_folder(layers.spark, layers.path(REPORTS, _RUN_TAG))
        and run_tag(layers) is None
    )


def get_output_version(layers: Layers) -> tuple:
    """Return a version token that changes with every release and batch run, using only file listings."""
    release = current_release(layers)
    marker_paths = (release.path(GOLD, RECOMMENDATIONS), layers.path(REPORTS, _RUN_TAG))
    return release.root, *(
        get_completion_time_ms(layers.spark, path) for path in marker_paths
    )


def _list_release_numbers(layers: Layers) -> list[int]:
    return sorted(
        map(int, list_subfolders(layers.spark, f"{layers.root}/{RELEASES}")),
        reverse=True,
    )
