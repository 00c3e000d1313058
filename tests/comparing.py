"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from fieldmetrics.sources.schemas import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB and return the (column, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        duckdb_types = [str(data_type).lower() for data_type in result.types]
        spark_types = [_SPARK_TYPES.get(name, name) for name in duckdb_types]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that columns, types and rows match the DuckDB query, ignoring row order. Return the row count."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert actual_df.dtypes == expected_dtypes
    assert_rows_equal(actual_df, expected_rows)
    return len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@contextmanager
def planned_shuffles() -> Iterator[list[set[str]]]:
    """Capture the input column names of every shuffle planned for a Parquet write within the block."""
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plan = writer._spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        shuffles.extend(
            [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
        )
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield shuffles


def assert_rows_equal(
    actual_df: DataFrame, expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = _sorted_rows(actual_df)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows {actual_rows[:5]} for {len(expected_rows)} {expected_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    row_tuples = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(row_tuples, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]
    return non_floats, [
        (index, math.inf if math.isnan(value) else value) for index, value in floats
    ]


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
