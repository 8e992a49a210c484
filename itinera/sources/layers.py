"""Layered output storage: one subfolder per layer, each with one subfolder per table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import StructType

from itinera.session import run_concurrently
from itinera.sources.storage import is_complete, new_staging_path, overwrite_writer
from itinera.sources.tables import read_validated_parquet

log = logging.getLogger(__name__)

RAW = "raw"
PROCESSED = "processed"
GOLD = "gold"
REPORTS = "reports"
EXPORTS = "exports"
MODELS = "models"

# Spreadsheet-compatible CSV: UTF-8, a header row, quotes escaped by doubling, and whitespace preserved.
_CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Layers:
    """Writes and reads the tables of one output folder.

    Every write overwrites the table, so an interrupted job can safely be rerun.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = (
            str(output_dir).rstrip("/")
            if output_dir
            else new_staging_path(spark, "run")
        )
        log.info("Output folder: %s", self.root)

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.root}/{layer}/{name}"

    def has(self, layer: str, name: str) -> bool:
        """Return whether the table has been completely written."""
        return is_complete(self.spark, self.path(layer, name))

    def read(self, layer: str, name: str, columns: Sequence[str]) -> DataFrame:
        """Read the given columns of a stored table, raising ``SourceError`` if any is missing."""
        return read_validated_parquet(
            self.spark, self.path(layer, name), columns
        ).select(*columns)

    def write(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and return a DataFrame that reads it back."""
        path = self.path(layer, name)
        overwrite_writer(df).parquet(path)
        log.info("Wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently and return DataFrames that read them back."""
        return run_concurrently(
            self.spark,
            {name: partial(self.write, layer, name, df) for name, df in tables.items()},
        )

    def export(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_rows: int = 0,
    ) -> DataFrame:
        """Write a table as CSV to the exports layer and read it back. Array columns are serialized as JSON.

        If given, ``file_rows`` is the maximum number of rows per file.
        """
        path = self.path(EXPORTS, name)
        df = df.withColumns(
            {
                column: to_json(column)
                for column, dtype in df.dtypes
                if dtype.startswith("array")
            }
        )
        limit_options = {"maxRecordsPerFile": file_rows} if file_rows else {}
        overwrite_writer(df).options(**_CSV_FORMAT, **limit_options).save(
            path, "csv", partitionBy=partition_by
        )
        log.info("Wrote %s", path)
        return self.read_export(name, df.schema)

    def read_export(
        self,
        name: str,
        schema: StructType | None = None,
        files: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a CSV export, or only the given ``files``. Without a schema, all file columns are read as strings."""
        # Use a null marker that matches no real value, to distinguish a quoted empty string from an empty field.
        reader = self.spark.read.options(**_CSV_FORMAT, multiLine=True, nullValue="\0")
        folder = self.path(EXPORTS, name)
        return reader.csv(
            folder if files is None else [f"{folder}/{file}" for file in files], schema
        )
