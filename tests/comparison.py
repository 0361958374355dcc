"""Compare Spark results with DuckDB's, or with each other, as multisets of rows."""

from __future__ import annotations

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from gradeloom import schema
from gradeloom.plans.statements import duckdb_statement

INPUT_TABLES = (
    *schema.SOURCE_TABLES,
    schema.RESENT_FILES,
    schema.DECISIONS,
    schema.PLATFORM_USAGE,
)


def run_duckdb(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def run_duckdb_statement(name: str, data_dir: str | Path) -> pa.Table:
    """Run one of the library's DuckDB statements and return its result."""
    return run_duckdb(duckdb_statement(name), data_dir)


def as_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order, with a float tolerance of 1e-9."""
    actual_counts = Counter(as_tuples(actual))
    expected_counts = Counter(as_tuples(expected))
    unexpected = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    for left, right in zip(unexpected, missing):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the schemas (column names, order and types) and the rows are equal."""
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        actual.schema.simpleString() == expected_schema
    ), f"{actual.schema.simpleString()} is not {expected_schema}"
    assert_same_rows(actual, expected)


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def _sort_key(row: tuple) -> list[str]:
    return [
        repr(round(v + 1e-8 / 3, 6) + 0.0 if isinstance(v, float) else v) for v in row
    ]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
