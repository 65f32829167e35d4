"""Helpers for comparing a job's output with its reference query in DuckDB."""

import csv
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rollcall.schemas import SCHEMAS


def run_sql(sql: str, exports_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query against the raw tables in ``exports_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(exports_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def query_rows(sql: str, exports_dir: str) -> list[tuple]:
    return run_sql(sql, exports_dir)[1]


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, rounding floats to 11 significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:4]}\n{len(missing)} missing: {missing[:4]}"


def assert_matches_sql(result_df: DataFrame, sql: str, exports_dir: str) -> None:
    expected_columns, expected_rows = run_sql(sql, exports_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


def read_csv_rows(folder: Path | str) -> list[dict]:
    """Read all CSV part files under a folder as a non-Spark consumer would."""
    csv.field_size_limit(1 << 24)
    rows = []
    for path in sorted(Path(folder).rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows
