"""Running aggregates over a file's lines that avoid processing a large file in a single task.

A window over an entire file would sort it on one core. Instead, each file is split into blocks of
consecutive lines. Windows run within each block, per-block totals are accumulated across the file,
and each block combines its local values with the carry-over from preceding blocks.
Most files fit in one block and need no block totals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.columns import drop_nulls
from rollcall.operators.lookups import lookup
from rollcall.operators.shares import repartition_by_row_count
from rollcall.session import materialize

LINES_PER_BLOCK = "spark.rollcall.linesPerBlock"
DEFAULT_LINES_PER_BLOCK = 20_000
BLOCK_COLUMN = "_block"
LONG_FILE_COLUMN = "_long_file"


@dataclass(frozen=True, eq=False)
class Running:
    """An associative aggregate of ``value`` over the current row and all preceding rows."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = True
    backward: bool = False

    def before(self) -> "Running":
        """Return a copy that excludes the current row."""
        return replace(self, includes_own_row=False)

    def from_the_end(self) -> "Running":
        """Return a copy that aggregates following rows instead of preceding rows."""
        return replace(self, backward=True)

    def over(self, column: str, partition_by: Sequence[str], order_by: str) -> Column:
        """Apply the aggregate to ``column`` as a window function."""
        window = Window.partitionBy(*partition_by).orderBy(
            F.desc(order_by) if self.backward else order_by
        )
        frame_end = Window.currentRow if self.includes_own_row else -1
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_max(value: Column) -> Running:
    """Define a cumulative maximum."""
    return Running(value, F.max, F.greatest)


def running_min(value: Column) -> Running:
    """Define a cumulative minimum."""
    return Running(value, F.min, F.least)


def running_sum(value: Column) -> Running:
    """Define a cumulative sum that is 0 before the first non-null value."""
    return Running(
        value, F.sum, lambda carry, local: F.zeroifnull(carry) + F.zeroifnull(local)
    )


def forward_fill(value: Column) -> Running:
    """Define a forward fill that takes the most recent non-null value by line number."""
    indexed_value = F.when(value.isNotNull(), F.struct("line_no", value.alias("value")))
    return Running(
        indexed_value, F.max, lambda carry, local: F.coalesce(local, carry)["value"]
    )


def assign_blocks(lines: DataFrame) -> DataFrame:
    """Add each line's block number, using ``spark.rollcall.linesPerBlock`` as the block size.

    If any file extends past its first block, also add a flag that is true on the lines of those files.
    """
    if BLOCK_COLUMN in lines.columns:
        return lines
    block_size = int(
        lines.sparkSession.conf.get(LINES_PER_BLOCK, str(DEFAULT_LINES_PER_BLOCK))
    )
    with_blocks = lines.withColumn(BLOCK_COLUMN, F.expr(f"line_no div {block_size}"))
    beyond_first_block = lines.filter(F.col("line_no") >= block_size).select("file_id")
    if beyond_first_block.isEmpty():
        return with_blocks
    long_files = materialize(beyond_first_block.distinct()).withColumn(
        LONG_FILE_COLUMN, F.lit(True)
    )
    return lookup(with_blocks, long_files, ["file_id"])


def repartition_by_block(lines: DataFrame, weight: int) -> DataFrame:
    """Assign blocks and repartition by them, scaling with line count. :func:`with_running_values` reuses the shuffle.

    Args:
        weight: Number of rows each line counts as toward ``spark.rollcall.rowsPerTask``.
    """
    return repartition_by_row_count(
        assign_blocks(lines), weight * lines.count(), "file_id", BLOCK_COLUMN
    )


def with_running_values(lines: DataFrame, **aggs: Running) -> DataFrame:
    """Add running aggregates per ``file_id``, ordered by ``line_no``, which may have gaps.

    The columns from :func:`assign_blocks` are retained so that a subsequent call reuses the shuffle.
    """
    with_blocks = assign_blocks(lines)
    if LONG_FILE_COLUMN in with_blocks.columns:
        return with_running_values_by_group(
            with_blocks, ["file_id", LONG_FILE_COLUMN], "line_no", aggs
        )
    null_carry = F.lit(None)
    within_block = _accumulate_within_blocks(
        _with_input_values(with_blocks, aggs), ["file_id"], "line_no", aggs
    )
    return within_block.withColumns(
        {name: agg.combine(null_carry, F.col(name)) for name, agg in aggs.items()}
    )


def with_running_values_by_group(
    df: DataFrame, group_by: Sequence[str], order_by: str, aggs: dict[str, Running]
) -> DataFrame:
    """Add running aggregates per group. The block column must be non-decreasing in ``order_by``.

    A group with a null in its key is excluded from the block totals, so it must fit in one block.
    """
    df = _with_input_values(df, aggs)
    total_exprs = []
    carry_exprs = {}
    combined_exprs = {}
    for name, agg in aggs.items():
        total_exprs.append(agg.aggregate(name).alias(name))
        carry_exprs[f"_carried_{name}"] = agg.before().over(
            name, group_by, BLOCK_COLUMN
        )
        combined_exprs[name] = agg.combine(F.col(f"_carried_{name}"), F.col(name))

    block_totals = (
        drop_nulls(df, *group_by).groupBy(*group_by, BLOCK_COLUMN).agg(*total_exprs)
    )
    carry_over = block_totals.withColumns(carry_exprs).drop(*aggs)
    within_block = _accumulate_within_blocks(df, group_by, order_by, aggs)
    return (
        within_block.join(carry_over, [*group_by, BLOCK_COLUMN], "left")
        .withColumns(combined_exprs)
        .drop(*carry_exprs)
    )


def _with_input_values(df: DataFrame, aggs: dict[str, Running]) -> DataFrame:
    return df.withColumns({name: agg.value for name, agg in aggs.items()})


def _accumulate_within_blocks(
    df: DataFrame, group_by: Sequence[str], order_by: str, aggs: dict[str, Running]
) -> DataFrame:
    return df.withColumns(
        {
            name: agg.over(name, [*group_by, BLOCK_COLUMN], order_by)
            for name, agg in aggs.items()
        }
    )


def with_next_line(lines: DataFrame, source: DataFrame, **values: Column) -> DataFrame:
    """Add values from the next line in ``source`` to each line, or null if there is no next line."""
    next_lines = source.select(
        "file_id",
        (F.col("line_no") - 1).alias("line_no"),
        *[value.alias(name) for name, value in values.items()],
    )
    return lines.join(
        next_lines.dropna(how="all", subset=list(values)),
        ["file_id", "line_no"],
        "left",
    )
