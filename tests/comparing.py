"""Compare Spark results with DuckDB's."""

import duckdb
import pyarrow as pa
import pytest

from stallbook.sources.tables import COLUMNS


def connect_duckdb(folder, row_filter="true"):
    """Return a DuckDB connection with a view per raw table. `row_filter` applies only to append-only tables."""
    connection = duckdb.connect()
    for table, columns in COLUMNS.items():
        condition = row_filter if "_loaded_at" in columns else "true"
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet' WHERE {condition}"
        )
    return connection


def strip_time_zones(table):
    """Cast timestamp columns to timezone-naive UTC to match DuckDB's representation."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_dicts(df):
    """Collect the rows of a DataFrame as dictionaries."""
    return strip_time_zones(df.toArrow()).to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.selectExpr(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and floating-point error."""
    actual, expected = strip_time_zones(actual), strip_time_zones(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_keys])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        assert actual[name].to_pylist() == [
            approx(value) for value in expected[name].to_pylist()
        ], name


def approx(value):
    """Wrap floats in `pytest.approx` and return other values unchanged."""
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
