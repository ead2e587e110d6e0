"""Helpers for comparing query results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb


def collect_rows(table):
    """Return the rows of a Spark DataFrame or an Arrow table as tuples."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    def to_multiset(rows):
        return Counter(
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in rows
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()
