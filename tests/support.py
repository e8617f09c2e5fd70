"""Test helpers for discovering queries, running their reference SQL, and comparing results."""

import importlib
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from pulseward import queries, schemas
from pulseward.operators.timeline import MIN_SLICE_SETTING
from pulseward.sources.tables import SMALL_INPUT_SETTING

QUERIES = queries.discover_queries()

EXPECTED_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Treat any key with more than a few rows as a hot key, and force Arrow batch boundaries to fall within a key.
TINY_SLICE_SETTINGS = {
    SMALL_INPUT_SETTING: "0",
    MIN_SLICE_SETTING: "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

# Run a test with the default settings and again with tiny slices, passing the overrides as ``slicing``.
parametrize_slicing = pytest.mark.parametrize(
    "slicing", [{}, TINY_SLICE_SETTINGS], ids=["whole", "sliced"]
)


def data_dir(scale: str) -> str:
    """Return the dataset directory for a scale factor under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, dataset_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a dataset directory."""
    with duckdb.connect() as connection:
        for table_name in schemas.TABLES:
            path = Path(dataset_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows with timestamps as epoch microseconds, sorted by non-float columns first."""
    columns = [
        (
            col.cast(pa.timestamp("us", col.type.tz)).cast(pa.int64())
            if pa.types.is_timestamp(col.type)
            else col
        )
        for col in table.columns
    ]
    sort_indices = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )
    rows = zip(*(col.to_pylist() for col in columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and tolerating floating-point summation error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(
    actual: DataFrame, query_name: str, dataset_dir: str | Path
) -> None:
    """Assert that a DataFrame matches the result of the reference SQL for ``query_name`` on a dataset."""
    assert_same_rows(actual, run_sql(EXPECTED_SQL[query_name], dataset_dir))


def column(df: DataFrame, expression: str, by: str | None = None) -> list:
    """Collect the values of a SQL expression, ordered by ``by`` if given and by value otherwise."""
    return [
        row[0]
        for row in df.selectExpr(f"{expression} AS v", f"{by or expression} AS o")
        .orderBy("o")
        .collect()
    ]


def get_file_stats(directory: str | Path) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every file under a directory."""
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a query and return the number of rows its scans read. Adaptive query execution must be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def apply_settings(spark: SparkSession, changed: dict[str, str]) -> None:
    """Apply config overrides without restoring them. The session must not be shared with other tests."""
    for key, value in changed.items():
        spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in changed}
    apply_settings(spark, changed)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
