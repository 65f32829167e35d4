"""Graph algorithms over students, courses and classes.

Members are connected through their group rather than pairwise, so the cost stays linear in group
size. Every iteration is written to shared scratch space to truncate the query plan and so that
losing an executor only reruns its own tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.columns import drop_nulls
from rollcall.operators.lookups import semi_join, lookup
from rollcall.schemas import extend_schema, parse_schema
from rollcall.session import materialize, new_scratch_path


def with_connected_component(
    df: DataFrame, node_column: str, input_edges: DataFrame, output_column: str
) -> DataFrame:
    """Label each row with the smallest node in its connected component, given a two-column edge list.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows, and the number of iterations is
    logarithmic in the length of the longest path.
    """
    endpoint_columns = input_edges.columns
    edges = input_edges.dropna().select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return lookup(df, edges.toDF(node_column, output_column), [node_column]).withColumn(
        output_column, F.coalesce(output_column, node_column)
    )


def _min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    joined_df = lookup(edges, _min_neighbors(edges, "low"), ["low"])
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined_df = lookup(edges, _min_neighbors(edges, "high"), ["high"])
    other_endpoint = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        other_endpoint.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or(F.col("end") == "high").alias("is_leaf")
    )
    return nodes.filter(F.col("is_leaf") & (F.col("links") > 1)).isEmpty()


def hops_from_sources(
    memberships: DataFrame,
    member_key: Sequence[str],
    group_key: Sequence[str],
    source_column: str,
) -> DataFrame:
    """Compute each member's distance to the nearest source, in shared groups, by breadth-first search.

    Each iteration writes only newly reached members. Their neighbors are at most one hop closer, so only
    the last two frontiers need to be tracked. Columns common to both keys, such as the school, partition the
    graph into independent searches; whenever half of them have finished, their memberships are pruned.

    Args:
        memberships: Member-to-group assignments. A group with a null in its key creates no edges.
        source_column: Column holding a source's label on all of its membership rows, and null elsewhere.

    Returns:
        One row per member with ``hops`` and the smallest label among the nearest sources. Both are null
        if no source is reachable.
    """
    spark = memberships.sparkSession
    min_label = F.min(source_column).alias(source_column)
    scope = [name for name in member_key if name in group_key]
    search_count = F.approx_count_distinct(F.xxhash64(F.lit(0), *scope)).alias(
        "searches"
    )
    levels_path = new_scratch_path(spark, "hops")

    def checkpoint_and_count_searches(
        df: DataFrame, path: str
    ) -> tuple[DataFrame, int]:
        df.write.parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
        return df, df.agg(search_count).first().searches

    memberships, retained_searches = checkpoint_and_count_searches(
        memberships, new_scratch_path(spark, "seats")
    )
    edges = drop_nulls(memberships, *group_key).drop(source_column)
    frontier, active_searches = checkpoint_and_count_searches(
        drop_nulls(memberships, source_column).groupBy(*member_key).agg(min_label),
        f"{levels_path}/hops=0",
    )
    previous_frontier, hops = frontier, 0
    while active_searches:
        if 2 * active_searches <= retained_searches:
            edges = materialize(semi_join(edges, frontier, scope))
            retained_searches = active_searches
        groups = materialize(
            lookup(edges, frontier, member_key, "inner")
            .groupBy(*group_key)
            .agg(min_label)
        )
        neighbors = lookup(
            lookup(edges, groups, group_key, "inner"),
            frontier.union(previous_frontier).drop(source_column),
            member_key,
            "anti",
        )
        previous_frontier, hops = frontier, hops + 1
        frontier, active_searches = checkpoint_and_count_searches(
            neighbors.groupBy(*member_key).agg(min_label), f"{levels_path}/hops={hops}"
        )

    visited_df = spark.read.schema(
        extend_schema(frontier.schema, parse_schema("hops int"))
    ).parquet(levels_path)
    return lookup(
        memberships.select(*member_key).distinct(), visited_df, member_key
    ).select(*member_key, "hops", source_column)
