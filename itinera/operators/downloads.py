"""CSV downloads for any number of dashboard selections.

One directory per selection would create too many small files, and clustering rows by selection would shuffle and sort
the whole export. Instead, rows are written from their existing partitions with ``selection_id`` as the first column,
and an index maps each selection to its files. Reading a selection scans only those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from itinera.functions.numeric import null_count
from itinera.sources.layers import EXPORTS, Layers
from itinera.sources.storage import overwrite_writer

ROWS_PER_FILE = 20_000


def export_selections(
    layers: Layers, name: str, rows: DataFrame, selections: DataFrame
) -> DataFrame:
    """Overwrite the export ``name`` with ``rows`` and return statistics on the data written for each selection."""
    columns = rows.drop("selection_id").columns
    overwrite_writer(rows.limit(0)).parquet(_columns_path(layers, name))
    exported_df = layers.export(_folder(name), rows, file_rows=ROWS_PER_FILE)
    metrics = {
        "row_count": lit(1),
        "missing_cells": null_count(columns),
        "priority_sum": col("marketing_priority"),
    }
    file_stats = exported_df.groupBy(
        "selection_id", col("_metadata.file_name").alias("file_name")
    ).agg(*(F.sum(expr).alias(metric) for metric, expr in metrics.items()))
    index = layers.write(
        EXPORTS, _index(name), file_stats.sortWithinPartitions("selection_id")
    )
    selection_stats = index.groupBy("selection_id").agg(
        *(F.sum(metric).alias(metric) for metric in metrics)
    )
    return (
        selections.select("selection_id")
        .join(selection_stats, "selection_id", "left")
        .fillna(0)
        .withColumns({"export_name": lit(name), "column_count": lit(len(columns))})
        .select(
            "selection_id",
            "export_name",
            "row_count",
            "column_count",
            "missing_cells",
            "priority_sum",
        )
    )


def read_export(layers: Layers, name: str, selection_id: int) -> DataFrame:
    """Read one selection from an export using the stored schema. The result is empty if no rows matched its filters."""
    schema = layers.spark.read.parquet(_columns_path(layers, name)).schema
    selection_filter = col("selection_id") == selection_id
    index_entries = layers.read(
        EXPORTS, _index(name), ["selection_id", "file_name"]
    ).filter(selection_filter)
    rows = layers.read_export(
        _folder(name), schema, [row.file_name for row in index_entries.collect()]
    )
    return rows.filter(selection_filter).drop("selection_id")


def _folder(name: str) -> str:
    return f"selections/{name}"


def _index(name: str) -> str:
    return f"{_folder(name)}_index"


def _columns_path(layers: Layers, name: str) -> str:
    return layers.path(EXPORTS, f"{_folder(name)}_columns")
