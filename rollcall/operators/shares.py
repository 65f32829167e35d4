"""Size partitions by row count.

Spark sizes tasks by compressed bytes, but a few megabytes of attendance marks can be millions of rows.
A high-cardinality aggregation, with nearly one group per row, holds all of them in memory.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = "spark.rollcall.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by key, targeting ``spark.rollcall.rowsPerTask`` rows per task and at least one task per core.

    Later aggregations on these keys, or a superset of them, need no additional shuffle.

    Args:
        row_count: Upper bound on the number of rows. Affects only the partition count.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
        ),
        *keys,
    )
