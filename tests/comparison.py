"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from mendline.sources.schemas import SCHEMAS


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def to_multiset(rows) -> Counter:
    """Return the normalized rows as a multiset, ignoring order but counting duplicates."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert (
        not extra and not missing
    ), f"{extra.total()} extra, such as {list(extra)[:3]}; {missing.total()} missing, such as {list(missing)[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, folder: Path | str) -> None:
    expected = connect_duckdb(folder).sql(sql)
    assert df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows, "the tables give this comparison nothing to check"
    assert_same_rows(df, expected_rows)
