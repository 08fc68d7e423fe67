"""Helpers for comparing job output with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.crosscheck import add_shared_definitions

SOURCE_TABLES = (
    "allocations",
    "time_entries",
    "entry_changes",
    "allocation_snapshots",
    "deliveries",
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def query(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement with the shared cross-check definitions and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(data_dir, add_shared_definitions(statement)).to_pylist()
    ]


def _type_name(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, with floating-point columns last so that rounding errors do not affect the order."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    values = [
        (col.cast("int64") if pa.types.is_timestamp(col.type) else col).to_pylist()
        for col in columns
    ]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the schemas (column names, order and types) and rows match, ignoring row order."""
    actual_columns, expected_columns = (
        [(column.name, _type_name(column.type)) for column in table.schema]
        for table in (actual, expected)
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Once ``df`` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
