"""Small helpers for building and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it does not require a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``(column_name, value)`` rows, dropping nulls."""
    numeric_df = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in columns))
    return numeric_df.unpivot([], None, "column_name", "value").dropna(subset="value")


def summary_rows(df: DataFrame, row_specs: Iterable[Mapping[str, object]]) -> DataFrame:
    """Build a small report in one scan of ``df``. Each row spec maps output columns to aggregates or literals."""
    structs = (struct(*alias_columns(row_spec)) for row_spec in row_specs)
    return df.agg(array(*structs).alias("lines")).select(inline("lines"))


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each expression or literal with its key, for use in ``select`` or ``agg``."""
    return [lit(value).alias(name) for name, value in columns.items()]


def materialize_report(report_df: DataFrame) -> DataFrame:
    """Collect a report once and return it as a local relation. Its row count must not depend on the input size."""
    return literal_frame(report_df.sparkSession, report_df.collect(), report_df.schema)
