"""Helpers for comparing Spark results with DuckDB reference queries and measuring partition skew."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the folder's tables as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us")).cast(pa.int64())
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_key_indices = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [repr(row[index]) for index in sort_key_indices]
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns in the same order, and the same rows in any order."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def max_task_row_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )
