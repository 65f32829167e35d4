"""Parse CSV records whose quoted cells span multiple physical lines.

Spark's ``multiLine`` option reads each file in a single task; this module keeps lines distributed.
Each line's quote state transition depends only on that line: it preserves the state, toggles it, or
resets it to a fixed value. Composing the transitions, first within blocks of lines and then across
blocks, gives the state after every line and therefore the record boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollcall.functions.cells import ends_inside_quotes, split_cells
from rollcall.operators.lookups import anti_join, semi_join
from rollcall.operators.running import (
    BLOCK_COLUMN,
    LONG_FILE_COLUMN,
    with_running_values,
    assign_blocks,
    running_min,
    running_sum,
)
from rollcall.session import materialize


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Return complete records with ``record_no`` (1-based per file), ``first_line``, ``last_line`` and ``cells``."""
    records = _concat_record_lines(_mark_records(lines), ["file_id"]).withColumnRenamed(
        "line_no", "first_line"
    )
    cells = split_cells(F.col("line_text")).alias("cells")
    return records.select("file_id", "record_no", "first_line", "last_line", cells)


def merge_multiline_records(lines: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Merge each record into the ``line_text`` of its first line and drop empty lines between records.

    Lines of a record that is unterminated at end of file stay separate and are flagged ``unclosed``.
    Most files have one record per line; only files with multiline records are shuffled.
    """
    text = F.col("line_text")
    lines = lines.select(*file_columns, "line_no", text)
    non_empty_lines = lines.filter(text != "").withColumn("unclosed", F.lit(False))
    open_quote_lines = lines.filter(
        text.contains('"') & ends_inside_quotes(text, False)
    )
    if open_quote_lines.isEmpty():
        return non_empty_lines
    multiline_files = materialize(open_quote_lines.select("file_id").distinct())
    marked_lines = materialize(
        _mark_records(semi_join(lines, multiline_files, ["file_id"]))
    )
    closed = _concat_record_lines(marked_lines, file_columns).select(
        *lines.columns, F.lit(False)
    )
    unclosed = marked_lines.filter(F.col("last_line").isNull()).select(
        *lines.columns, F.lit(True)
    )
    return (
        anti_join(non_empty_lines, multiline_files, ["file_id"])
        .union(materialize(closed))
        .union(unclosed)
    )


def _mark_records(lines: DataFrame) -> DataFrame:
    """Add ``record_no`` and ``last_line`` (null if unterminated) to each line that belongs to a record."""
    ends_record = ~F.col("_open")
    record_lines = _with_quote_state(lines).filter(
        ~ends_record | (F.col("line_text") != "")
    )
    marked_lines = with_running_values(
        record_lines,
        _closed=running_sum(ends_record.cast("int")).before(),
        last_line=running_min(F.when(ends_record, F.col("line_no"))).from_the_end(),
    )
    return marked_lines.select(
        *lines.columns, (F.col("_closed") + 1).alias("record_no"), "last_line"
    )


def _concat_record_lines(
    marked_lines: DataFrame, file_columns: Sequence[str]
) -> DataFrame:
    """Concatenate each record's lines, first dropping unterminated records since they may span most of a file."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    return (
        marked_lines.filter(F.col("last_line").isNotNull())
        .groupBy(*file_columns, "record_no", "last_line")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines["line_text"], "\n").alias("line_text"),
        )
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``_open``, which is true if the line ends inside a quoted cell."""
    text = F.col("line_text")
    has_quote = text.contains('"')
    transitions = assign_blocks(lines).withColumns(
        {
            "_from_outside": (has_quote & ends_inside_quotes(text, False)).cast("int"),
            "_from_inside": (~has_quote | ends_inside_quotes(text, True)).cast("int"),
        }
    )
    block_keys = [
        column
        for column in ("file_id", LONG_FILE_COLUMN, BLOCK_COLUMN)
        if column in transitions.columns
    ]
    within_block = transitions.withColumns(
        _compose_quote_transitions(Window.partitionBy(*block_keys).orderBy("line_no"))
    )
    if LONG_FILE_COLUMN not in block_keys:
        return within_block.withColumn("_open", F.col("_from_outside") == 1)

    block_transitions = (
        within_block.filter(LONG_FILE_COLUMN)
        .groupBy(*block_keys)
        .agg(
            *[
                F.max_by(column, "line_no").alias(column)
                for column in ("_from_outside", "_from_inside")
            ]
        )
    )
    open_at_start = (
        block_transitions.withColumns(
            _compose_quote_transitions(
                Window.partitionBy("file_id").orderBy(BLOCK_COLUMN)
            )
        )
        .filter(F.col("_from_outside") == 1)
        .select(
            "file_id",
            LONG_FILE_COLUMN,
            (F.col(BLOCK_COLUMN) + 1).alias(BLOCK_COLUMN),
            F.lit(True).alias("_starts_open"),
        )
    )
    end_state = F.when(F.col("_starts_open"), F.col("_from_inside")).otherwise(
        F.col("_from_outside")
    )
    return within_block.join(open_at_start, block_keys, "left").withColumn(
        "_open", end_state == 1
    )


def _compose_quote_transitions(window: WindowSpec) -> dict[str, Column]:
    """Compose per-row transitions into the cumulative quote state (0 or 1) for each initial state."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_outside = F.col("_from_outside")
    from_inside = F.col("_from_inside")
    toggles = F.sum((from_outside > from_inside).cast("int")).over(running_window)
    # Toggles before the last reset are counted twice, so they cancel out modulo 2.
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + toggles), ignorenulls=True
    ).over(running_window)
    return {
        "_from_outside": (F.coalesce(last_reset, F.lit(0)) + toggles) % 2,
        "_from_inside": (F.coalesce(last_reset, F.lit(1)) + toggles) % 2,
    }
