"""Helpers for comparing Spark results with DuckDB query results."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

SOURCE_TABLES = ("invoice_lines", "invoice_feed", "product_catalog", "crm_records")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def assert_same_table(
    result: DataFrame | pa.Table,
    expected_relation: duckdb.DuckDBPyRelation,
    ordered: bool = False,
) -> None:
    """Assert that both results have the same column names, types and rows."""
    actual_table = result if isinstance(result, pa.Table) else result.toArrow()
    expected_table = expected_relation.to_arrow_table()
    assert actual_table.column_names == expected_table.column_names
    for actual, expected in zip(actual_table.schema, expected_table.schema):
        assert (
            actual.type == expected.type
            or pa.types.is_list(actual.type)
            and pa.types.is_list(expected.type)
        ), (actual, expected)
    actual_rows = _arrow_to_rows(actual_table)
    expected_rows = _arrow_to_rows(expected_table)
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual == expected or all(map(_values_match, actual, expected)), (
            actual,
            expected,
        )
    assert len(actual_rows) == len(expected_rows)
