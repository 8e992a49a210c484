"""Shuffle long, narrow tables as compressed columnar blocks.

A row of a few short strings takes several times more space in a shuffle than in Parquet. Each task therefore packs
rows with the same target partition into small Parquet blocks (parcels), which Spark shuffles instead. Equal keys land in
one task, which holds its rows in memory, so callers must size the task count by row count and salt hot keys first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from itinera.scale.batches import coalesce_batches
from itinera.scale.frames import union_by_name
from itinera.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Above this many tasks, blocks hold too few rows to amortize the Parquet metadata overhead.
_MAX_TASKS = 4096
_SUPPORTED_TYPES = {"string", "boolean", "int", "bigint", "double", "date"}
_BATCH_ROWS = 1 << 15
_TASK_COLUMN = "_task"


def should_pack(num_tasks: int, *dfs: DataFrame) -> bool:
    """Return whether all column types are supported and ``num_tasks`` is low enough to benefit from a packed shuffle."""
    return num_tasks <= _MAX_TASKS and all(
        dtype in _SUPPORTED_TYPES for df in dfs for _, dtype in df.dtypes
    )


def sum_by_key(
    df: DataFrame, keys: Sequence[str], amount_col: str, num_tasks: int
) -> DataFrame:
    """Sum ``amount_col`` grouped by all other columns, which must not contain NaN or negative zero."""
    group_cols = [name for name in df.columns if name != amount_col]

    def sum_partition(
        packed_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _unpack_tables(packed_batches).values():
            sums = table.group_by(group_cols, use_threads=False).aggregate(
                [(amount_col, "sum")]
            )
            yield from sums.select([*group_cols, f"{amount_col}_sum"]).rename_columns(
                [*group_cols, amount_col]
            ).to_batches()

    schema = df.groupBy(*group_cols).agg(F.sum(amount_col).alias(amount_col)).schema
    return _dealt([df], keys, num_tasks).mapInArrow(sum_partition, schema.toNullable())


def left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_tasks: int,
    partition_expr: Column | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup_df, keys, "left")`` with a packed shuffle. Key types must match and must not be double.

    Rows with the same ``partition_expr`` go to the same task. It must be an integer derived only from the keys, such
    as their hash.
    """
    schema = df.join(lookup_df, list(keys), "left").schema.toNullable()
    output_cols = schema.names
    empty_lookup = to_arrow_schema(lookup_df.schema.toNullable()).empty_table()

    def join_partition(
        packed_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables_by_side = _unpack_tables(packed_batches)
        if 0 in tables_by_side:
            joined = tables_by_side[0].join(
                tables_by_side.get(1, empty_lookup),
                list(keys),
                join_type="left outer",
                use_threads=False,
            )
            yield from _cluster_by_keys(joined.select(output_cols), keys).to_batches(
                _BATCH_ROWS
            )

    return _dealt([df, lookup_df], keys, num_tasks, partition_expr).mapInArrow(
        join_partition, schema
    )


def _dealt(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    num_tasks: int,
    partition_expr: Column | None = None,
) -> DataFrame:
    """Pack the DataFrames into blocks, tag each block with its input index (``side``), and co-partition them by key."""
    partition_id = pmod(
        xxhash64(*keys) if partition_expr is None else partition_expr, lit(num_tasks)
    ).cast("int")
    pack = partial(_pack_batches, keys[0])
    packed_dfs = (
        df.withColumn(_TASK_COLUMN, partition_id).mapInArrow(
            pack, f"{_TASK_COLUMN} int, parcel binary"
        )
        for df in dfs
    )
    tagged_df = union_by_name(
        packed_df.withColumn("side", lit(side))
        for side, packed_df in enumerate(packed_dfs)
    )
    return tagged_df.repartitionById(num_tasks, _TASK_COLUMN)


def _pack_batches(
    first_key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches):
        table = _cluster_by_keys(table, [_TASK_COLUMN, first_key])
        partition_ids, payload = table[_TASK_COLUMN].to_numpy(), table.drop_columns(
            _TASK_COLUMN
        )
        starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
        blocks = [
            _serialize_table(payload[start:stop])
            for start, stop in pairwise([*starts, len(payload)])
        ]
        yield pa.record_batch({_TASK_COLUMN: partition_ids[starts], "parcel": blocks})


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    nullable_table = pa.table(table.columns, table.column_names)
    pq.write_table(
        nullable_table,
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _unpack_tables(packed_batches: Iterable[pa.RecordBatch]) -> dict[int, pa.Table]:
    """Deserialize a partition's blocks into one table per input, keyed by ``side``."""
    tables_by_side: dict[int, list[pa.Table]] = {}
    for batch in packed_batches:
        for side, block in zip(batch["side"].to_pylist(), batch["parcel"].to_pylist()):
            tables_by_side.setdefault(side, []).append(
                pq.ParquetFile(pa.BufferReader(block)).read(use_threads=False)
            )
    return {side: pa.concat_tables(tables) for side, tables in tables_by_side.items()}


def _cluster_by_keys(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Reorder rows so that equal keys are adjacent, which improves compression."""
    table = table.combine_chunks()
    key_codes = [
        table[name]
        .chunk(0)
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        for name in keys
    ]
    # Downcast the codes, because NumPy sorts small integer types in linear time.
    return table.take(
        np.lexsort(
            [
                codes.astype(np.min_scalar_type(codes.max()))
                for codes in reversed(key_codes)
            ]
        )
    )
