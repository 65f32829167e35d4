"""Pivot from one row per code to one column per code and measure, without aggregating values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.fields import reject
from rollcall.operators.lookups import lookup
from rollcall.session import materialize

_BYTES_PER_FILE = 256 << 20

# Approximate size of a line, excluding commas.
_BYTES_PER_LINE = 32


def reject_duplicate_keys(df: DataFrame, keys: Sequence[str], reason: str) -> DataFrame:
    """Reject every row with a duplicate key, since a pivot has only one cell per key."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    return reject(
        lookup(df, duplicate_keys, keys), F.col("_copies").isNotNull(), reason
    ).drop("_copies")


def pivot_measures(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    codes: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Pivot to one row per index, with ``<code>-<measure>`` columns ordered by measure, then code.

    Input rows must be unique per index and code; see :func:`reject_duplicate_keys`.
    """
    agg_exprs = [
        F.max(F.when(F.col(pivot_col) == code, F.col(measure))).alias(
            f"{code}-{measure}"
        )
        for measure in measures
        for code in codes
    ]
    return df.groupBy(*index).agg(*agg_exprs)


def pivot_as_csv(
    df: DataFrame, index: Sequence[str], pivot_col: str, measures: Sequence[str]
) -> DataFrame:
    """Pivot like :func:`pivot_measures` on every code in the data and render the result as CSV lines.

    Each line is built from its populated cells and padded with commas, so neither the query plan
    nor the work per cell grows with the number of codes.

    Returns:
        One ``line`` per row and one partition per output file, each starting with the header.
    """
    row_count, code_count = df.agg(F.count("*"), F.count_distinct(pivot_col)).first()
    num_columns = code_count * len(measures)
    num_files = max(
        1, math.ceil(row_count * (num_columns + _BYTES_PER_LINE) / _BYTES_PER_FILE)
    )

    # All codes appear on a single header line, so they also fit in a single row.
    codes = materialize(
        df.select(pivot_col)
        .distinct()
        .agg(F.sort_array(F.collect_list(pivot_col)).alias("codes"))
    )

    def build_header_cells(measure: str) -> Column:
        return F.transform(
            "codes", lambda code: _csv_cell(F.concat(code, F.lit(f"-{measure}")))
        )

    header = F.concat_ws(
        ",",
        *[_csv_cell(F.lit(name)) for name in index],
        *map(build_header_cells, measures),
    )
    headers = codes.select(
        F.explode(F.sequence(F.lit(0), F.lit(num_files - 1))), F.lit(0), header
    )

    ranked = lookup(
        df,
        codes.select(F.posexplode("codes").alias("_rank", pivot_col)),
        [pivot_col],
        "inner",
    )
    cells = [
        F.struct(
            (F.col("_rank") + i * code_count + 1).alias("column"),
            _csv_cell(F.col(measure)).alias("text"),
        )
        for i, measure in enumerate(measures)
    ]
    sparse_rows = ranked.groupBy(*index).agg(
        F.sort_array(F.flatten(F.collect_list(F.array(*cells)))).alias("_cells")
    )

    def prepend_delimiters(cell: Column, i: Column) -> Column:
        gap = cell.column - F.zeroifnull(F.get("_cells", i - 1).column)
        return F.concat(F.repeat(F.lit(","), gap), cell.text)

    line = F.concat(
        F.concat_ws(",", *[_csv_cell(F.col(name)) for name in index]),
        F.array_join(F.transform("_cells", prepend_delimiters), ""),
        F.repeat(F.lit(","), num_columns - F.element_at("_cells", -1).column),
    )
    lines = sparse_rows.select(
        F.pmod(F.xxhash64(*index), F.lit(num_files)), F.lit(1), line
    ).union(headers)
    partitioned = lines.toDF("file", "position", "line").repartitionById(
        num_files, F.col("file").cast("int")
    )
    return partitioned.sortWithinPartitions("position").select("line")


def _csv_cell(value: Column) -> Column:
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)
