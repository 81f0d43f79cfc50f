"""Helpers for comparing Spark and DuckDB results by schema and rows."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstream.sources.shop import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return pa.table(connection.sql(statement))


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    actual = _normalize_and_sort(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    expected = _normalize_and_sort(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            assert _values_match(actual_value, expected_value), (
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    normalized_schema = pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    sort_fields = sorted(
        normalized_schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(normalized_schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
