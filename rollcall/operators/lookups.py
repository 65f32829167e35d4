"""Skew-tolerant joins for data where one school, file or student accounts for a large share of the rows.

No broadcast hints are used: Spark broadcasts a side that is below its size threshold and shuffles
otherwise, in which case adaptive query execution (AQE) splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.session import materialize


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    also: Column | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, using null-safe equality.

    AQE splits a skewed partition only if both join inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join to a per-key aggregate does not
    qualify because it reuses the aggregate's shuffle. Null-safe keys hash differently, so this
    join always gets its own shuffles and can be split.

    Args:
        on: Join keys present on both sides; the result keeps those from ``df``.
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        also: Additional join condition.
    """
    prefix, existing_columns = "_key_", {name.lower() for name in df.columns}
    while any(f"{prefix}{key}".lower() in existing_columns for key in on):
        prefix = f"_{prefix}"
    key_aliases = {key: f"{prefix}{key}" for key in on}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    if also is not None:
        condition &= also
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key appears at least once in ``keys``."""
    return lookup(df, keys.select(*on).distinct(), on, "semi")


def anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key does not appear in ``keys``."""
    return lookup(df, keys.select(*on).distinct(), on, "anti")


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join to a table that may also be skewed. Null keys never match.

    Spark can split skewed partitions on both sides of an inner join but only on the left side of a
    left join, so matched and unmatched rows are computed separately.
    """
    right = right.dropna(subset=list(on))
    return lookup(left, right, on, "inner").unionByName(
        anti_join(left, right, on), allowMissingColumns=True
    )


def lookup_with_fallback(
    df: DataFrame,
    key: str,
    lookup_df: DataFrame,
    preferred_key: str,
    fallback_key: str,
    decisive: str,
) -> DataFrame:
    """Add all columns of a lookup table, joining on a preferred key with a fallback.

    Values come from the ``preferred_key`` match unless its ``decisive`` column is null or empty, in
    which case they all come from the ``fallback_key`` match. A row appears once per pair of matches.
    """
    record = F.struct(*lookup_df.columns)
    preferred = lookup_df.select(
        F.col(preferred_key).alias(key), record.alias("_first")
    ).dropna(subset=[key])
    fallback = lookup_df.select(
        F.col(fallback_key).alias(key), record.alias("_second")
    ).dropna(subset=[key])
    selected_record = F.when(
        F.col("_first")[decisive] != "", F.col("_first")
    ).otherwise(F.col("_second"))
    # Resolve the fallback within the lookup table so the large input is joined only once.
    resolved = materialize(
        preferred.join(fallback, key, "full").select(
            key, selected_record.alias("_chosen")
        )
    )
    return lookup(df, resolved, [key]).select(*df.columns, "_chosen.*")


def semi_join_any_key(
    df: DataFrame, columns: Sequence[str], keys: DataFrame
) -> DataFrame:
    """Return rows where any of ``columns`` matches a value in the single-column ``keys``.

    Uses one equi-join per column, since an OR join condition would compare all pairs of rows.
    """
    keys = keys.dropna().distinct()
    joined = df
    for column in columns:
        joined = lookup(
            joined,
            keys.toDF(column).withColumn(f"_has_{column}", F.lit(True)),
            [column],
        )
    return joined.filter(F.coalesce(*[f"_has_{column}" for column in columns])).select(
        *df.columns
    )
