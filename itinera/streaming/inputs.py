"""Streaming readers for source tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from itinera.session import max_batch_bytes
from itinera.sources.layers import Layers
from itinera.sources.storage import (
    is_complete,
    is_folder,
    overwrite_writer,
    get_size_bytes,
    list_subfolders,
)
from itinera.sources.tables import (
    SCHEMAS,
    SourceError,
    fingerprint,
    read_validated_parquet,
    read_table,
    get_table_schema,
    table_path,
)

INBOX = "inbox"
REPLAY_BATCHES = 3
# By default Spark skips late-arriving files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using the declared schema of a source table.

    Each micro-batch reads as many files as fit in ``batch_bytes`` (by default the session limit), and at least one.
    """
    reader = spark.readStream.schema(get_table_schema(table))
    return reader.options(
        maxBytesPerTrigger=batch_bytes or max_batch_bytes(spark),
        maxFileAge=_MAX_FILE_AGE,
    ).parquet(folder)


def replay_table(
    layers: Layers, source_dir: str, table: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a source table in about ``batches`` micro-batches, or more if they would exceed the session's size limit.

    A table stored as a folder is monitored in place, so files added later are also picked up. A single-file table is
    first split into several files in the output folder. This happens once, so a resumed stream sees the same files.
    """
    spark = layers.spark
    folder = table_path(source_dir, table)
    if not is_folder(spark, folder):
        folder = _split_source_for_replay(layers, source_dir, table, batches)
    size_bytes = get_size_bytes(spark, folder)
    if size_bytes:
        read_validated_parquet(spark, folder, SCHEMAS[table])
    return read_parquet_stream(
        spark, folder, table, min(size_bytes // batches + 1, max_batch_bytes(spark))
    )


def _split_source_for_replay(
    layers: Layers, source_dir: str, table: str, num_files: int
) -> str:
    """Split a single-file source into a folder named after its fingerprint, and return that folder.

    Raises ``SourceError`` if the file has since been rewritten, as new rows cannot be distinguished from old ones.
    """
    spark = layers.spark
    source_path = table_path(source_dir, table)
    inbox_dir = layers.path(INBOX, table)
    df = read_table(spark, source_dir, table)
    version = fingerprint(spark, [source_path])
    copied_versions = [
        name
        for name in list_subfolders(spark, inbox_dir)
        if is_complete(spark, f"{inbox_dir}/{name}")
    ]
    if not copied_versions:
        overwrite_writer(df).option(
            "maxRecordsPerFile", math.ceil(df.count() / num_files)
        ).parquet(f"{inbox_dir}/{version}")
    elif copied_versions != [version]:
        raise SourceError(
            f"{source_path} has changed since this stream began. "
            "Start again with a new output folder, or make the table a folder and add new rows as new files."
        )
    return f"{inbox_dir}/{version}"
