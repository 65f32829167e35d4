"""Clean up spacer and overflow columns in CSV exports of print-formatted reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.cells import non_empty_positions, has_content
from rollcall.functions.text import is_blank
from rollcall.operators.columns import cell, with_cells
from rollcall.operators.lookups import lookup
from rollcall.operators.running import with_running_values, running_min, running_sum
from rollcall.session import materialize


def drop_empty_columns(lines: DataFrame) -> DataFrame:
    """Drop the columns that are empty on every line of a file.

    ``positions`` holds the remaining column indexes and ``cells`` their values. Lines whose cells
    are all empty are also dropped.
    """
    # Only commas and quotes determine which cells are non-empty, and each file has few distinct patterns.
    patterns = lines.select(
        "file_id", F.regexp_replace("line_text", '[^,"]++', "x").alias("line_text")
    ).distinct()
    file_positions = materialize(
        with_cells(patterns)
        .select(
            "file_id",
            F.explode_outer(non_empty_positions(F.col("cells"))).alias("position"),
        )
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
    )
    non_empty_lines = with_cells(
        lookup(lines, file_positions, ["file_id"], "inner")
    ).filter(has_content(F.col("cells")))
    return non_empty_lines.withColumn(
        "cells", F.transform("positions", lambda pos: F.coalesce(cell(pos), F.lit("")))
    )


def shift_first_run(lines: DataFrame, source: str, target: str) -> DataFrame:
    """Move each file's first consecutive run of non-blank ``source`` values into ``target``.

    Adds a ``shifted`` flag that is true on the affected lines.
    """
    has_value = ~is_blank(F.col(source))
    with_counts = with_running_values(
        lines,
        _first=running_min(F.when(has_value, F.col("line_no"))),
        _filled=running_sum(has_value.cast("int")),
    )
    # A line is in the first run if every line since the first non-blank value is also non-blank.
    flagged = with_counts.withColumn(
        "shifted",
        has_value & (F.col("_filled") == F.col("line_no") - F.col("_first") + 1),
    )
    shifted = F.col("shifted")
    updates = {
        target: F.when(shifted, F.col(source)).otherwise(F.col(target)),
        source: F.when(~shifted, F.col(source)),
    }
    return flagged.withColumns(updates).select(*lines.columns, "shifted")
