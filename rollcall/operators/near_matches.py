"""Fuzzy matching that finds all name pairs within edit distance 2 without a cross join.

Only names that share a blocking key are compared. Keys are generated so that any two names within
the maximum distance share at least one.

A reference name is normally keyed by its three segments: two edits leave one segment intact and near
its original position (Li et al., "Pass-Join", 2011). However, a common surname produces a hot key.
Names that would need too many comparisons are instead keyed by their deletion neighborhood: every
string formed by deleting up to two characters. This yields more keys, but they are far more selective.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.columns import drop_nulls
from rollcall.operators.lookups import semi_join, lookup
from rollcall.session import materialize

MAX_EDITS = 2
NUM_SEGMENTS = MAX_EDITS + 1

# Up to this many comparisons per key are always cheaper than generating deletion keys for a name.
MAX_DIRECT_COMPARISONS = 32

# Positions to probe for an intact segment in a query name that is length_diff longer than the reference.
# The edits before the segment are bounded by the number of preceding segments, and likewise after it.
_SEGMENT_PROBES = [
    [length_diff, segment, shift]
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    for segment in range(NUM_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]


def find_fuzzy_matches(
    queries: DataFrame, reference: DataFrame, scope: Sequence[str], name_col: str
) -> DataFrame:
    """Match distinct query and reference names with equal ``scope`` columns and edit distance at most 2.

    An edit inserts, deletes or replaces one code point. Returns the ``scope`` columns, the query name
    in ``name_col``, the reference name as ``match``, and their ``distance``.
    """
    query_name = F.col(name_col)
    match = F.col("match")
    join_keys = [*scope, "_key"]
    queries = drop_nulls(queries.select(*scope, name_col), name_col).distinct()
    reference = drop_nulls(
        reference.select(*scope, query_name.alias("match")), "match"
    ).distinct()
    probes = _with_segment_keys(queries, query_name, _SEGMENT_PROBES)
    segments = _with_segment_keys(
        reference, match, [[0, segment, 0] for segment in range(NUM_SEGMENTS)]
    )

    hot_keys = (
        probes.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > MAX_DIRECT_COMPARISONS)
    )
    exceeds_rekey_cost = F.col("count") > F.pow(F.length(match), 2) / 2
    hot_names = materialize(
        lookup(segments, hot_keys, join_keys, "semi", exceeds_rekey_cost)
        .drop("_key")
        .distinct()
    )
    candidates = _join_on_blocking_key(
        probes, lookup(segments, hot_names, reference.columns, "anti"), join_keys
    )
    if not hot_names.isEmpty():
        candidate_length = F.explode(
            F.sequence(F.length(match) - MAX_EDITS, F.length(match) + MAX_EDITS)
        )
        lengths = hot_names.select(*scope, candidate_length.alias("_length"))
        eligible = semi_join(
            queries.withColumn("_length", F.length(query_name)),
            lengths,
            lengths.columns,
        ).drop("_length")
        deletion_candidates = _join_on_blocking_key(
            _with_deletion_keys(eligible, query_name),
            _with_deletion_keys(hot_names, match),
            join_keys,
        )
        candidates = candidates.unionByName(deletion_candidates)

    scored = candidates.withColumn(
        "distance", F.levenshtein(query_name, match, MAX_EDITS)
    )
    return scored.filter(F.col("distance") >= 0).distinct()


def _join_on_blocking_key(
    queries: DataFrame, reference: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Use a sort-merge join to avoid a broadcast, since the planner's size estimates ignore exploded keys."""
    return lookup(queries, reference.hint("merge"), join_keys, "inner").drop("_key")


def _with_segment_keys(
    names: DataFrame, text: Column, probes: list[list[int]]
) -> DataFrame:
    """Emit one row per probe, keyed by the implied reference length, segment index and substring."""
    length_diff, segment, shift = (F.get("_place", index) for index in range(3))
    length = F.length(text) - length_diff
    start, end = (
        F.floor(length * bound / NUM_SEGMENTS).cast("int")
        for bound in (segment, segment + 1)
    )
    key = F.xxhash64(length, segment, F.substr(text, start + shift + 1, end - start))
    return (
        names.withColumn("_place", F.explode(F.lit(probes)))
        .withColumn("_key", key)
        .drop("_place")
    )


def _with_deletion_keys(names: DataFrame, text: Column) -> DataFrame:
    """Emit one row per variant with up to two characters deleted. Deleting past the end is a no-op."""

    def delete_char(value: Column, pos: Column) -> Column:
        return F.overlay(value, F.lit(""), pos, 1)

    def hash_variants(last_pos: Column) -> Column:
        variant = delete_char(text, last_pos)
        return F.transform(
            F.sequence(F.lit(1), last_pos),
            lambda pos: F.xxhash64(delete_char(variant, pos)),
        )

    keys = F.flatten(
        F.transform(F.sequence(F.lit(1), F.length(text) + 1), hash_variants)
    )
    # Set the partition count explicitly, or Spark would coalesce partitions that are about to grow 100x.
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return names.repartition(num_partitions).withColumn(
        "_key", F.explode(F.array_distinct(keys))
    )
