"""Select and rank rows within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.lookups import lookup
from rollcall.operators.running import (
    BLOCK_COLUMN,
    with_running_values_by_group,
    running_sum,
)


def keep_max_per_group(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Return all rows where ``column`` equals its group maximum. Scans the input twice."""
    max_values = df.groupBy(*group_by).agg(F.max(column).alias(column))
    return lookup(df, max_values, [*group_by, column], "semi")


def last_row_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str] = (),
) -> DataFrame:
    """Return the last row of each group by ``order_by``, with nulls sorted first.

    Partial aggregation means each task shuffles only one row per group.
    """
    return (
        df.groupBy(*group_by)
        .agg(F.max(F.struct(*order_by, *values)).alias("_row"))
        .select(*group_by, "_row.*")
    )


def first_row_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str] = (),
) -> DataFrame:
    """Return the first row of each group by ``order_by``."""
    return (
        df.groupBy(*group_by)
        .agg(F.min(F.struct(*order_by, *values)).alias("_row"))
        .select(*group_by, "_row.*")
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so no task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def rank_descending(
    df: DataFrame, group_by: Sequence[str], column: str, rank_col: str, step: float
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows with a greater value.

    Rows are counted per distinct value and the counts are accumulated in value ranges of width
    ``step``, so no task sorts an entire group. Group keys and values must not be null.
    """
    counts = (
        df.groupBy(*group_by, column)
        .count()
        .withColumn(BLOCK_COLUMN, F.rint(F.col(column) / step))
    )
    greater_count = running_sum(F.col("count")).from_the_end().before()
    ranks = with_running_values_by_group(
        counts, group_by, column, {rank_col: greater_count}
    )
    return lookup(
        df,
        ranks.select(*group_by, column, (F.col(rank_col) + 1).alias(rank_col)),
        [*group_by, column],
    )


def most_frequent(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the mode of each string column per group, ignoring nulls and breaking ties by smallest value."""
    counts = (
        df.unpivot(list(group_by), list(columns), "_column", "_value")
        .groupBy(*group_by, "_column", "_value")
        .count()
    )
    sort_key = F.when(F.col("_value").isNotNull(), F.struct(-F.col("count"), "_value"))
    modes = [
        F.min(F.when(F.col("_column") == name, sort_key))["_value"].alias(name)
        for name in columns
    ]
    return counts.groupBy(*group_by).agg(*modes)
