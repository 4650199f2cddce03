"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tundish.definitions import build_definition_sql
from tundish.sources.inputs import INPUT_COLUMNS, input_path

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def create_arrow_table(column_types: dict[str, str], rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def _create_typed_df(
    spark: SparkSession, column_types: dict[str, str], rows: Iterable[dict]
) -> DataFrame:
    schema = ", ".join(map(" ".join, column_types.items()))
    return spark.createDataFrame(create_arrow_table(column_types, rows), schema)


def create_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema; columns missing from a row are null."""
    return _create_typed_df(spark, INPUT_COLUMNS[table], rows)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    column_types = dict(field.split() for field in schema.split(", "))
    return _create_typed_df(
        spark, column_types, (dict(zip(column_types, row)) for row in rows)
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_COLUMNS:
        connection.read_parquet(input_path(data_dir, table)).create_view(table)
    return connection


def run_query(data_dir: str, sql: str, *definition_names: str) -> pa.Table:
    """Run a DuckDB query against the input tables and views of the named SQL definitions."""
    with connect_duckdb(data_dir) as connection:
        for name in definition_names:
            connection.sql(build_definition_sql(name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order and comparing floats to nine significant digits."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    actual, expected = (
        sorted(as_tuples(rows), key=sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_query(data_dir, build_definition_sql(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
