"""DataFrame helpers that avoid shuffling large text columns by shuffling or broadcasting only IDs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.lookups import lookup
from rollcall.session import materialize

# Spark config key and default for the maximum in-memory size of a broadcast table, in bytes.
BROADCAST_BYTES_KEY = "spark.rollcall.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Per-row hash table overhead, excluding column values.
_BYTES_PER_ROW = 48


def join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join wide rows to a lookup table of numeric and string columns, materializing it to estimate its size.

    If it fits within the broadcast threshold, the lookup table is broadcast to avoid shuffling ``df``.
    Otherwise both sides are shuffled, using a join that lets Spark split skewed keys.
    """
    lookup_df = materialize(lookup_df)
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in lookup_df.dtypes
        if dtype == "string"
    ]
    (size,) = lookup_df.agg(
        F.zeroifnull(
            F.sum(sum(string_sizes, F.lit(_BYTES_PER_ROW + 8 * len(lookup_df.columns))))
        )
    ).first()
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    return lookup(
        df, F.broadcast(lookup_df) if size <= threshold else lookup_df, on, how
    )


def keep_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep rows that match ``ids_df``, using a semi join on all of its columns."""
    return join_with_auto_broadcast(df, ids_df, ids_df.columns, "semi")


def drop_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop rows that match ``ids_df``, using an anti join on all of its columns."""
    return join_with_auto_broadcast(df, ids_df, ids_df.columns, "anti")


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str] = ("doc_id",), order_col: str = "text"
) -> DataFrame:
    """Return one row per key, keeping the row with the greatest ``order_col`` value.

    Rows with a null in any key column are dropped because they cannot be identified in the output.
    Detecting duplicates shuffles only the key columns.
    """
    df = df.dropna(subset=list(key_cols))
    duplicate_keys_df = (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .select(*key_cols)
    )
    if duplicate_keys_df.count() == 0:
        return df
    row_struct = F.struct("*")
    max_row = F.max_by(row_struct, F.struct(order_col, F.to_json(row_struct))).alias(
        "best"
    )
    return drop_ids(df, duplicate_keys_df).union(
        keep_ids(df, duplicate_keys_df).groupBy(*key_cols).agg(max_row).select("best.*")
    )


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def select_document_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, sanitized non-null ``text`` and ``extra_cols``, deduplicated by ``doc_id``."""
    deduplicated_df = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), "text", *extra_cols)
    )
    return deduplicated_df.select("doc_id", sanitize_text(), *extra_cols)


def compute_num_partitions(
    spark: SparkSession, total_size: float | None, partition_size: int
) -> int:
    """Return a partition count that keeps the average size within ``partition_size``, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_size or 0) / partition_size),
    )
