"""The source tables and their declared schemas. Sources are read-only."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from itinera.session import run_concurrently
from itinera.sources.storage import exists, get_shared_root

log = logging.getLogger(__name__)

# Metadata column holding the position of a row in its source file.
ROW_SEQ = "row_seq"

_DELIVERED_FILE_SCHEMA = {
    "file_id": "bigint",
    "feed": "string",
    "file_name": "string",
    "modified_at": "timestamp",
    "body": "string",
}

SCHEMAS = {
    "destinations": {
        "row_seq": "bigint",
        "country": "string",
        "destination": "string",
        "attractiveness": "string",
        "cost": "string",
        "rating": "string",
        "visitors": "string",
    },
    "market_signals": {
        "row_seq": "bigint",
        "country": "string",
        "month": "string",
        "demand_index": "string",
    },
    "reviews": {
        "country": "string",
        "destination": "string",
        "sentiment": "string",
        "score": "double",
    },
    "external_factors": {
        "country": "string",
        "destination": "string",
        "flight_price": "string",
        "weather": "string",
    },
    "campaigns": {
        "country": "string",
        "destination": "string",
        "campaign_budget": "string",
        "conversion_rate": "double",
        "roi": "bigint",
        "status": "string",
    },
    "destination_names": {"country": "string", "code": "string", "name": "string"},
    "landing_files": _DELIVERED_FILE_SCHEMA,
    "backfill_files": _DELIVERED_FILE_SCHEMA,
    "dashboard_selections": {
        "selection_id": "bigint",
        "countries": "array<string>",
        "weather_bands": "array<string>",
        "category": "string",
        "period_start": "date",
        "period_end": "date",
        "max_budget": "double",
    },
}

# Maps the five dataset names used in reports to their source tables.
DATASETS = {
    "destinations": "destinations",
    "market": "market_signals",
    "reviews": "reviews",
    "external": "external_factors",
    "campaigns": "campaigns",
}


class SourceError(ValueError):
    """Raised when a table cannot be read or is missing a declared column."""


def get_table_schema(table: str) -> str:
    """Return the declared schema of a source table as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def table_path(source_dir: str, table: str) -> str:
    """Return the path of a source table, which is either one Parquet file or a folder of them."""
    return f"{str(source_dir).rstrip('/')}/{table}.parquet"


def read_validated_parquet(
    spark: SparkSession, path: str, required_columns: Iterable[str]
) -> DataFrame:
    """Read a Parquet table, logging and raising ``SourceError`` if it is unreadable or lacks a required column."""
    try:
        df = spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        log.error("Cannot read %s: %s", path, error)
        raise SourceError(f"Cannot read {path}") from error
    missing = ", ".join(
        column for column in required_columns if column not in df.columns
    )
    if missing:
        log.error("%s lacks the column(s) %s", path, missing)
        raise SourceError(f"{path} lacks the column(s) {missing}")
    log.info("Reading %s: %s", path, df.schema.simpleString())
    return df


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a source with its declared schema. Validate it first, as Spark would fill missing columns with nulls."""
    path = table_path(source_dir, table)
    read_validated_parquet(spark, path, SCHEMAS[table])
    return spark.read.schema(get_table_schema(table)).parquet(path)


def read_dataset(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """Read one of the five raw datasets."""
    return read_table(spark, source_dir, DATASETS[dataset])


def read_datasets(
    spark: SparkSession, source_dir: str, datasets: Iterable[str] = DATASETS
) -> dict[str, DataFrame]:
    """Read several raw datasets, by default all five."""
    return run_concurrently(
        spark,
        {name: partial(read_dataset, spark, source_dir, name) for name in datasets},
    )


def read_destination_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the governed lookup table that maps country and code to destination name."""
    return read_table(spark, source_dir, "destination_names")


def source_paths(source_dir: str) -> list[str]:
    """Return the paths of the five datasets and the destination name lookup table."""
    return [
        table_path(source_dir, table)
        for table in (*DATASETS.values(), "destination_names")
    ]


def has_sources(spark: SparkSession, source_dir: str) -> bool:
    """Return whether the five datasets and the destination name lookup table all exist."""
    return all(exists(spark, path) for path in source_paths(source_dir))


def get_persistent_folder(
    spark: SparkSession, prefix: str, source_dir: str, *settings: object
) -> str:
    """Return a shared-folder path for one kind of result, keyed by source and settings and stable across sessions."""
    folder_id = uuid.uuid5(
        uuid.NAMESPACE_URL, repr((str(source_dir).rstrip("/"), *settings))
    )
    return f"{get_shared_root(spark)}/{prefix}-{folder_id.hex}"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten. Reads only metadata."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]
