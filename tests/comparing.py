"""Helpers for comparing a Spark query's result with its reference SQL in DuckDB."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tickermart.crosscheck import get_reference_sql


def run_sql(sql: str, snapshot: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(snapshot).glob("*.parquet"):
            if table.stem in sql:
                connection.execute(
                    f"CREATE TABLE {table.stem} AS SELECT * FROM '{table}'"
                )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, snapshot: str
) -> None:
    assert_same_rows(
        query(spark, snapshot).toArrow(), run_sql(get_reference_sql(query), snapshot)
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        matches = pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        if pa.types.is_floating(field.type):
            matches = matches & np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                equal_nan=True,
            )
        else:
            matches = (
                matches & pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
            )
        mismatches = np.flatnonzero(~matches)[:3]
        assert not len(
            mismatches
        ), f"{field.name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
