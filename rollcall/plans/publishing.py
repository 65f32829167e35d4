"""Register loaded tables in the Spark catalog so that consumers can query them by name with plain SQL."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.loads.academics import SCHEDULES
from rollcall.loads.base import Load
from rollcall.loads.marks import ATTENDANCE_DETAIL
from rollcall.loads.students import ALL_STUDENTS, ROSTER
from rollcall.operators.columns import union_by_name
from rollcall.session import run_concurrently, new_scratch_path
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.store import PUBLISHED_AS
from rollcall.workspace import Workspace

ROSTER_NAME = "student_info.roster"
PUBLISHED_TABLES = {
    "attendance.at_report": ATTENDANCE_DETAIL,
    ROSTER_NAME: ROSTER,
    "schedules.student_schedules": SCHEDULES,
    "student_info.all_students": ALL_STUDENTS,
}

_COVERAGE_SQL = f"""
WITH students AS (
    SELECT table_name, school_id, id, count(*) AS table_rows
    FROM ({" UNION ALL ".join(f"SELECT '{name}' AS table_name, school_id, id FROM {name}" for name in PUBLISHED_TABLES)})
    GROUP BY ALL)
SELECT table_name, school_id, sum(table_rows) AS table_rows, count(id) AS students, count(listed) AS on_roster
FROM students LEFT JOIN (SELECT DISTINCT school_id, id, true AS listed FROM {ROSTER_NAME}) USING (school_id, id)
GROUP BY ALL
"""


def publish(load: Load, workspace: Workspace, table_name: str) -> None:
    """Bring a load's table up to date and show it as ``dataset.table`` to every session that shares the catalog.

    From then on the name follows every commit, whether of a load, a stream or a compaction.
    """
    if table_name.count(".") != 1 or not load.mode.has_table:
        raise ValueError(
            f"{load.name} cannot be published as {table_name}: it takes a table, and a name like dataset.table."
        )
    store = load.update(workspace)
    columns_by_table = store.notes.setdefault(PUBLISHED_AS, {})
    if columns_by_table.get(table_name) != load.schema.names:
        columns_by_table[table_name] = load.schema.names
        store.commit()


def warehouse_publish(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish marks, rosters, schedules and the all-students table, first as of autumn and then with all batches.

    A table that is already loaded is never rolled back to autumn. After each of the two runs, a separate
    session queries the tables using only their catalog names. Returns its results: per run, table and school,
    the row count, the number of distinct students, and how many of those are on the school's roster.
    """
    workspace = Workspace(spark, exports_dir, settings)
    autumn_workspace = workspace.as_of(settings.autumn_end)
    coverage_dfs = []

    def publish_next(load: Load, table_name: str) -> None:
        publish(
            load,
            workspace if workspace.store(load.name).has() else autumn_workspace,
            table_name,
        )

    for run_no in (1, 2):
        run_concurrently(
            spark,
            *[
                partial(publish_next, load, table_name)
                for table_name, load in PUBLISHED_TABLES.items()
            ],
        )
        scratch_path = new_scratch_path(spark, "findings")
        spark.newSession().sql(_COVERAGE_SQL).write.parquet(scratch_path)
        coverage_dfs.append(
            spark.read.parquet(scratch_path).select(F.lit(run_no).alias("run_no"), "*")
        )
    return union_by_name(coverage_dfs)
