"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from lakepost.plans.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def to_row_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, keeping duplicates and ignoring order."""
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the query result."""
    expected = connection.sql(sql).to_arrow_table()
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra
    ), f"{len(extra)} rows too many, such as {extra[:2]}; missing {missing[:2]}"
    assert not missing, f"{len(missing)} rows missing, such as {missing[:2]}"
