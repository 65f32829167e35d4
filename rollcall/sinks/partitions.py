"""Table partition layouts, which let a change rewrite only the affected partitions.

A layout lists the partition columns: ``school_id`` is hash-bucketed and must come first, a date is
partitioned by month, and ``report_type`` by value.
"""

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Session config key for the number of buckets in a new store. The default scales with the cluster's cores.
SCHOOL_BUCKETS = "spark.rollcall.schoolBuckets"
MIN_DEFAULT_BUCKETS = 8

PARTITION_COLUMN = "part"

type Layout = tuple[str, ...]

BY_SCHOOL = ("school_id",)
BY_SCHOOL_AND_MONTH = ("school_id", "date")


def get_num_school_buckets(spark: SparkSession) -> int:
    """Return the number of buckets for a new store."""
    default = max(MIN_DEFAULT_BUCKETS, spark.sparkContext.defaultParallelism)
    return int(spark.conf.get(SCHOOL_BUCKETS, str(default)))


def school_bucket(buckets: int) -> Column:
    """Return the hash bucket of a row's ``school_id``."""
    return F.pmod(F.xxhash64(F.col("school_id").cast("bigint")), F.lit(buckets))


def partition_name(layout: Layout, buckets: int) -> Column:
    """Return the name of a row's partition, such as ``3-202509``."""

    def partition_value(column: str) -> Column:
        if column == "school_id":
            return school_bucket(buckets)
        if column == "report_type":
            return F.regexp_extract(column, "[a-z_]{1,40}", 0)
        return 100 * F.year(column) + F.month(column)

    return F.concat_ws(
        "-",
        *[
            F.coalesce(partition_value(column).cast("string"), F.lit("none"))
            for column in layout
        ],
    )


def part_of(folder: str) -> str:
    """Return a folder's partition name, or an empty string if it is unpartitioned."""
    return folder.partition(f"/{PARTITION_COLUMN}=")[2]


def may_hold(folder: str, buckets: set[int]) -> bool:
    """Return whether a folder of a school-partitioned table may contain rows in these buckets."""
    bucket_match = re.match("[0-9]+", part_of(folder))
    return not bucket_match or int(bucket_match[0]) in buckets
