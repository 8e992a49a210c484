"""Readers for the documents table, plus helpers and conventions shared by all operators.

* Null text is treated as empty, and text is never truncated.
* Documents are ordered by ``doc_id``, nulls last. Rows with duplicate or null ids are distinguished by their text.
* Operators only read the columns they reference, so extra columns can have any name.
* An empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from itinera.scale.joins import KeySkewStats, lookup_join
from itinera.session import shuffle_partitions
from itinera.sources.storage import stage
from itinera.sources.tables import read_validated_parquet, table_path

# Internal composite key that identifies and orders documents. Neither column is ever null.
DOC_KEY_COLUMNS = ["_id", "_tag"]

_NULL_ID_SENTINEL = 2**63 - 1
# These rows hold text or trigger per-text work, so the hot key threshold is much lower than for numeric tables.
_HOT_KEY_THRESHOLD = 250
# Salted keys are hashed to partitions, so many small buckets balance better than a few large ones.
_SALTS_PER_TASK = 16


def read_documents(
    spark: SparkSession, source_dir: str, *required_columns: str
) -> DataFrame:
    """Read all columns of the ``documents`` table, validating that any ``required_columns`` are present."""
    return read_validated_parquet(
        spark,
        table_path(source_dir, "documents"),
        ["doc_id", "text", *required_columns],
    )


def read_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``labels`` table, which labels a subset of the documents as toxic (1) or non-toxic (0)."""
    return read_validated_parquet(
        spark, table_path(source_dir, "labels"), ["doc_id", "toxic"]
    )


def read_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``embeddings`` table, which has one vector per ``vec_id``."""
    return read_validated_parquet(
        spark, table_path(source_dir, "embeddings"), ["vec_id", "embedding"]
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return select_keyed_texts(docs).drop(*DOC_KEY_COLUMNS)


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS``, ``doc_id``, ``text`` and any ``extra_columns``."""
    return docs.select(
        *_build_key_columns(),
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*_build_key_columns(), struct("*").alias("row"))


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a struct of ``DOC_KEY_COLUMNS``."""
    return nullif(key["_id"], lit(_NULL_ID_SENTINEL))


def join_skewed_groups(
    rows: DataFrame,
    group_stats: DataFrame,
    keys: Sequence[str],
    size_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's statistics, splitting the hot keys identified by ``size_column``."""
    return lookup_join(
        rows,
        group_stats,
        keys,
        how,
        KeySkewStats(
            group_stats.select(*keys, size_column),
            keys,
            size_column,
            _HOT_KEY_THRESHOLD,
        ),
    )


def add_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    group_filter: Column,
    how: str = "inner",
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add the group's ``count`` and ``aggregates`` to each row, for groups whose results satisfy ``group_filter``.

    ``rows`` should be materialized. Each aggregate is a (function, input column) pair, and the function must be able
    to merge its own partial results, as sum can. Every group, skewed or not, is salted by hashing ``salt_columns``,
    which should distinguish the rows within a group. Aggregates are computed per salt, merged per group and joined
    back on the salted key, so the query plan does not depend on the data.
    """
    num_salts = _SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    join_keys = [*keys, "_slice"]
    aggregates = {"count": (F.sum, lit(1)), **aggregates}
    salted_df = rows.withColumn("_slice", pmod(F.hash(*salt_columns), lit(num_salts)))
    partial_aggs = salted_df.groupBy(*join_keys).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(stage(group_aggs.filter(group_filter)), join_keys, how).drop(
        "_slice"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def _build_key_columns() -> list[Column]:
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("_id"), xxhash64(text_or_empty()).alias("_tag")]
