"""Recovery drills: interrupt a real load just before it commits, restart it, and count the stored rows.

Drills verify on the cluster's own file system that a failed run neither loses nor duplicates rows.
They run in a temporary warehouse and never touch the persistent one.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.loads.academics import SCHEDULES
from rollcall.loads.base import FILES_TABLE, Load
from rollcall.loads.students import ROSTER
from rollcall.operators.columns import union_by_name
from rollcall.schemas import BATCH_KEY
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.quarantine import QUARANTINE
from rollcall.sinks.store import ROWS
from rollcall.workspace import Workspace


def simulate_crash_before_commit(load: Load, workspace: Workspace) -> None:
    """Write everything that a run writes, and leave it as a crash before the commit would."""
    load.stage_new_files(workspace, workspace.store(load.name))


def append_restart_once(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Interrupt the first-semester roster load, run the full load twice, and count stored rows per batch."""
    workspace = Workspace(spark, exports_dir, replace(settings, warehouse_dir=None))
    simulate_crash_before_commit(ROSTER, workspace.as_of(settings.midyear))
    ROSTER.run(workspace)
    ROSTER.run(workspace)

    store = workspace.store(ROSTER.name)
    metric_tables = {
        "files": FILES_TABLE,
        "table_rows": ROWS,
        "rejected_rows": QUARANTINE,
    }
    table_dfs = [
        store.read(table).select(*BATCH_KEY, F.lit(table).alias("table"))
        for table in metric_tables.values()
    ]
    by_batch = union_by_name(table_dfs).groupBy(*BATCH_KEY)
    return by_batch.agg(
        *[
            F.count_if(F.col("table") == table).alias(name)
            for name, table in metric_tables.items()
        ]
    )


def replace_interrupted(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the autumn schedules, interrupt and restart their replacement, and count rows at both stages."""
    workspace = Workspace(spark, exports_dir, replace(settings, warehouse_dir=None))
    SCHEDULES.run(workspace.as_of(settings.autumn_end))
    simulate_crash_before_commit(SCHEDULES, workspace)
    after_crash = SCHEDULES.read(workspace.store(SCHEDULES.name)).withColumn(
        "stage", F.lit("stopped")
    )
    after_restart = SCHEDULES.run(workspace).withColumn("stage", F.lit("restarted"))
    grouped = after_crash.unionByName(after_restart).groupBy(
        "stage", "school_id", "entry_id"
    )
    return grouped.agg(
        F.count("*").alias("table_rows"), F.count_distinct("id").alias("students")
    )
