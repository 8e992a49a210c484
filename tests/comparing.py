"""Helpers for order-insensitive table comparison and for running a plan's reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from itinera.plans import sql
from itinera.sources.tables import SCHEMAS, table_path


def run_reference_sql(name: str, source_dir: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB against the tables in ``source_dir``."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in SCHEMAS:
            path = Path(table_path(source_dir, table))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(connection.sql(sql.build_statement(name)))


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Return the rows of a table as dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_records(actual), _sorted_records(expected)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected): {mismatches} in {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sorted_records(table: pa.Table) -> list[dict]:
    """Sort rows by the non-float columns first, so that floating-point error does not misalign the comparison."""
    sort_columns = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    return sorted(
        table.to_pylist(),
        key=lambda row: [(row[name] is None, row[name]) for name in sort_columns],
    )


def assert_rows(actual: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame contains exactly the given rows, in any order."""
    table = actual.toArrow()
    expected_rows = [
        dict(zip(table.column_names, row, strict=True)) for row in expected
    ]
    assert_tables_equal(table, pa.Table.from_pylist(expected_rows, table.schema))
