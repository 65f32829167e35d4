"""Spark session setup, shared scratch storage and concurrent job execution."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.sinks.files import FileSystemClient

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless the deployment or the caller overrides them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # One school can account for much of a table, so splitting its skewed partition is always worthwhile.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Report text compresses about 20x, so even a few megabytes are expensive to process.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Listing a hundred partition directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
}

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# These apply while writing partitioned output or restoring rows from it.
PARTITIONED_WRITE_CONF = {
    # Without concurrent writers, a task sorts all its rows by partition column before writing any.
    MAX_FILE_WRITERS_KEY: "32",
    # Spark measures compressed shuffle size. Sorting the rows takes about 15x as much memory.
    ADVISORY_PARTITION_SIZE_KEY: "8m",
    # Use a shuffled hash join for lookup tables too large to broadcast, which avoids sorting the probe side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
    # A map task's output for one partition cannot be split further, and a large school's rows are contiguous.
    "spark.sql.files.maxPartitionBytes": "4m",
    # Keep packing multiple small files into one input partition.
    "spark.sql.files.openCostInBytes": "128k",
}

_writes_lock = threading.Lock()
_active_writes: Counter[SparkSession] = Counter()
_saved_conf: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session tuned for report data. Jobs produce the same results on any other session."""
    builder_conf = {**STARTUP_CONF, **(conf or {})}
    builder = SparkSession.builder.appName("rollcall").config(map=builder_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    deployment_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_CONF.items():
        if key not in builder_conf and not deployment_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder that every executor can reach, below ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def divided_write(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``PARTITIONED_WRITE_CONF`` to bound task memory for a write's scans, joins and sorts.

    Writes may run concurrently. The original session configuration is restored when the last one finishes.
    """
    with _writes_lock:
        if not _active_writes[spark]:
            _saved_conf[spark] = {
                key: spark.conf.get(key, None) for key in PARTITIONED_WRITE_CONF
            }
            _configure(spark, PARTITIONED_WRITE_CONF)
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _writes_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                _configure(spark, _saved_conf.pop(spark))


def _configure(spark: SparkSession, conf: Mapping[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    The result is computed only once, survives executor loss, and gives the planner accurate size
    statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    with divided_write(spark) if partition_by else nullcontext():
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit. Use for large tables only read inside the block."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        FileSystemClient(spark, path).remove(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).filter(F.lit(False))


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently; raise the first failure once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
