"""Helpers for comparing results against reference SQL and building small test inputs."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from gaugeworks.workspace import create_local_df


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem in sql:
                connection.execute(
                    f"CREATE TABLE {path.stem} AS SELECT * FROM '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, type categories and rows match the SQL result.

    Row order is ignored, and floats are compared with a tolerance.
    """
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_type_category, actual.schema.types)) == list(
        map(_type_category, expected.schema.types)
    )
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual, expected) -> None:
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def is_close(a, b) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
):
    """Evaluate the expression for each input value, supplied as column ``v``."""
    df = create_local_df(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _type_category(data_type: pa.DataType) -> str:
    """Return the type name, ignoring bit width. DuckDB returns integer sums as decimal(38, 0)."""
    if pa.types.is_list(data_type):
        return f"list of {_type_category(data_type.value_type)}"
    if pa.types.is_integer(data_type) or data_type == pa.decimal128(38, 0):
        return "integer"
    return "float" if pa.types.is_floating(data_type) else str(data_type)


def _sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, float | list)]
    return repr(exact_values), [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
