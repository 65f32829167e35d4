"""Storable, mergeable sketches for approximate aggregation of large columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers take at most 16 KB and give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashing them first so empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), HLL_LG_CONFIG_K
    )
