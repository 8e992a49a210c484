"""Shared cluster storage and staging of intermediate tables.

A result that is read more than once is written as Parquet under ``spark.checkpoint.dir``. It then survives executor
loss, later passes benefit from column pruning, and the optimizer knows its size.
"""

from __future__ import annotations

import getpass
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)
_writer_locks: dict[str, threading.Lock] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the library's root folder on storage shared by all executors. It is stable across sessions."""
    return f"{_get_checkpoint_base(spark)}/itinera"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory if unset, so that Spark ML can truncate the lineage of iterative fits."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_get_checkpoint_base(spark))


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back without lineage.

    The files are deleted when the enclosing ``staging_scope`` ends, or otherwise on application exit.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        stage_files(rows, partition_by)
    )


def stage_files(rows: DataFrame, partition_by: str | None = None) -> str:
    """Like ``stage``, but return the path of the staged table."""
    folder = new_staging_path(rows.sparkSession, "stage")
    rows.write.parquet(folder, partitionBy=partition_by)
    staged_folders = _staged_in_scope.get()
    if staged_folders is None:
        filesystem, path = _resolve_hadoop_path(rows.sparkSession, folder)
        filesystem.deleteOnExit(path)
    else:
        staged_folders.append(folder)
    return folder


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the block, make Spark delete a query's shuffle files as soon as the query ends.

    They are never reread once a result is staged, and this halves disk usage for a job that shuffles its input twice.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged within the block on exit, so that they do not accumulate in a long-running stream."""
    staged_folders: list[str] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            filesystem, path = _resolve_hadoop_path(spark, folder)
            filesystem.delete(path, True)


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites its entire target and writes ``_SUCCESS``, regardless of cluster defaults."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


@contextmanager
def sole_writer(folder: str) -> Iterator[None]:
    """Hold a per-folder lock so that only one job in this application at a time checks and writes the folder.

    Otherwise two jobs could both find it empty, and the second would overwrite files that the first is reading.
    """
    with _writer_locks.setdefault(folder, threading.Lock()):
        yield


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a finished ``overwrite_writer`` write."""
    filesystem, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return filesystem.exists(marker)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a folder."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isDirectory()


def get_completion_time_ms(spark: SparkSession, folder: str) -> int:
    """Return the modification time of the folder's ``_SUCCESS`` marker in epoch milliseconds, or 0 if it is missing."""
    filesystem, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return (
        filesystem.getFileStatus(marker).getModificationTime()
        if filesystem.exists(marker)
        else 0
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files at or under an existing location."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders, or an empty list if ``folder`` does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(
        status.getPath().getName()
        for status in filesystem.listStatus(path)
        if status.isDirectory()
    )


class StoredFile(NamedTuple):
    """Metadata of a file on any storage that Spark can read. ``uri`` is ``path`` with special characters escaped."""

    path: str
    uri: str
    name: str
    size: int
    modified_at: datetime


def get_stored_file(spark: SparkSession, location: str) -> StoredFile:
    """Return the metadata of an existing file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return _status_to_stored_file(filesystem.getFileStatus(path))


def list_files_recursive(spark: SparkSession, folder: str) -> dict[str, StoredFile]:
    """Recursively list the files under an existing folder, keyed by relative path."""
    filesystem, root = _resolve_hadoop_path(spark, folder)
    files = {}
    for status in filesystem.listStatus(root):
        file = _status_to_stored_file(status)
        if status.isDirectory():
            files |= {
                f"{file.name}/{subpath}": child
                for subpath, child in list_files_recursive(spark, file.path).items()
            }
        else:
            files[file.name] = file
    return files


def read_first_matching_line(
    spark: SparkSession, location: str, predicate: Callable[[str], bool]
) -> str:
    """Read a text file only up to the first line matching ``predicate`` and return it, or "" if none matches."""
    (filesystem, path), hadoop = (
        _resolve_hadoop_path(spark, location),
        spark._jvm.org.apache.hadoop,
    )
    codec = hadoop.io.compress.CompressionCodecFactory(filesystem.getConf()).getCodec(
        path
    )
    with closing(filesystem.open(path)) as stream:
        reader = hadoop.util.LineReader(
            codec.createInputStream(stream) if codec else stream, b"\n"
        )
        buffer, bom = hadoop.io.Text(), "\N{BYTE ORDER MARK}"
        while reader.readLine(buffer):
            line, bom = buffer.toString().removeprefix(bom), ""
            if predicate(line):
                return line
    return ""


class OwnedFolders:
    """Tracks the folders that a writer has created, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def claim(self, folder: str) -> str:
        """Mark a folder about to be written as owned if it does not exist yet, and return its path."""
        if not is_folder(self._spark, folder):
            self._created.add(folder)
        return folder

    def remove(self, folders: Iterable[str]) -> None:
        """Delete the given folders, skipping any that this writer does not own."""
        for folder in self._created.intersection(folders):
            filesystem, path = _resolve_hadoop_path(self._spark, folder)
            filesystem.delete(path, True)
            self._created.remove(folder)


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a Spark path to a fully qualified URI that PyArrow can resolve inside a task."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return re.sub(
        "^s3a:", "s3:", filesystem.makeQualified(path).toUri().toASCIIString()
    )


def _get_checkpoint_base(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    # SparkContext appends its own subfolder to the checkpoint directory it is given.
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None)
        or (sc.getCheckpointDir() or "").rpartition("/")[0]
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    return f"file:{tempfile.gettempdir()}/checkpoints-{getpass.getuser()}"


def _status_to_stored_file(status) -> StoredFile:
    path = status.getPath()
    modified_at = datetime.fromtimestamp(
        status.getModificationTime() / 1000, timezone.utc
    )
    return StoredFile(
        path.toString(),
        path.toUri().toString(),
        path.getName(),
        status.getLen(),
        modified_at,
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` of a location, to support any storage that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
