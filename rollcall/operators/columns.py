"""Helpers for selecting, naming and casting report columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions.cells import split_cells


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with ``MissingColumnsError`` if any column is missing."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"The input lacks the columns {', '.join(missing)}.")
    return df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to the declared types."""
    casts = [
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return require_columns(df, schema.names).selectExpr(*casts)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_empty_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where all of the given string columns are null or empty."""
    return df.filter(" OR ".join(f"`{name}` <> ''" for name in columns))


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return (
        df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
        if columns
        else df
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    After ``withColumns``, Spark inlines a column's whole expression into every filter that references
    it. Generator output cannot be inlined, so the columns are passed through a single-row generator.
    """
    temp_columns = {f"_once_{name}": value for name, value in columns.items()}
    struct_fields = ", ".join(f"`_once_{name}` AS `{name}`" for name in columns)
    return (
        df.withColumns(temp_columns)
        .selectExpr("*", f"inline(array(struct({struct_fields})))")
        .drop(*temp_columns)
    )


def with_cells(lines: DataFrame) -> DataFrame:
    """Add ``cells``, the comma-separated values of ``line_text``."""
    return with_columns_evaluated_once(
        lines, {"cells": split_cells(F.col("line_text"))}
    )


def cell(index: int | Column) -> Column:
    """Return the element of ``cells`` at a zero-based index, or null if out of bounds."""
    return F.get("cells", index)
