"""Test helpers for comparing results and running the library's DuckDB statements."""

import csv
import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwise.runtime.sizing import create_local_dataframe


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.timestamp().hex()
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6f}" if isinstance(value, int | float) else repr(value)
            for value in row
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert matches, f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def evaluate_on_texts(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    df = create_local_dataframe(
        spark, enumerate(texts), "place int, text string"
    ).repartition(2)
    return [
        value for _, value in sorted(df.select("place", column_fn(df.text)).collect())
    ]


def read_report(report_dir: Path) -> list[dict[str, str]]:
    """Read the records of all CSV files in a directory without Spark."""
    records = []
    for part_file in sorted(report_dir.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as lines:
            records += csv.DictReader(lines)
    return records


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on a directory of Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            scan = f"read_parquet('{table}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {table.stem} AS FROM {scan}")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB result."""
    columns, rows = run_sql(statement, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def save_table(
    data_dir: Path, name: str, schema: str, rows: Iterable[Sequence]
) -> None:
    """Write rows to a Parquet table with the given DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema), data_dir / f"{name}.parquet"
    )
