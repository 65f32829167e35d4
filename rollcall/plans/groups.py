"""Named groups of loads that run from a single entry point, resume after an interruption and write a run log."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.loads.academics import GRADES, SCHEDULES, TRANSCRIPTS
from rollcall.loads.base import FILES_TABLE, Load
from rollcall.loads.behavior import BEHAVIOR_EVENTS, BEHAVIOR_REFERRALS
from rollcall.loads.catalog import LOADS
from rollcall.loads.day_counts import TOTAL_ATTENDANCE, WEEKLY_ATTENDANCE
from rollcall.loads.marks import ATTENDANCE_DETAIL, HALF_DAY
from rollcall.loads.scorecards import DATA_QUALITY
from rollcall.loads.students import MEDICAL_COMPLIANCE, ROSTER, STUDENT_EMAILS
from rollcall.loads.swipes import HALL_SWEEPS, TARDY_SWIPES
from rollcall.operators.columns import union_by_name
from rollcall.operators.lookups import anti_join
from rollcall.schemas import FILE_KEY, parse_schema
from rollcall.session import empty_dataframe
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.store import Store
from rollcall.workspace import Workspace

_ATTENDANCE = (
    ATTENDANCE_DETAIL,
    HALF_DAY,
    TOTAL_ATTENDANCE,
    WEEKLY_ATTENDANCE,
    HALL_SWEEPS,
    TARDY_SWIPES,
)
_SNAPSHOTS = (
    SCHEDULES,
    TRANSCRIPTS,
    BEHAVIOR_EVENTS,
    BEHAVIOR_REFERRALS,
    MEDICAL_COMPLIANCE,
)
GROUPS = {
    "weekly_report": (
        ROSTER,
        *_ATTENDANCE,
        DATA_QUALITY,
        BEHAVIOR_EVENTS,
        BEHAVIOR_REFERRALS,
        GRADES,
    ),
    "newsletter": _ATTENDANCE,
    "daily_attendance": (ATTENDANCE_DETAIL, HALF_DAY),
    "drop_folder": (
        ROSTER,
        ATTENDANCE_DETAIL,
        HALF_DAY,
        *_SNAPSHOTS,
        HALL_SWEEPS,
        STUDENT_EMAILS,
    ),
    "all_tables": LOADS,
}

# Reports that not every district has. Their step is skipped while report_lines has no rows for them.
OPTIONAL_LOADS = (HALL_SWEEPS,)

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"
STEPS, SCHOOLS = "steps", "schools"
_SCHOOLS_SCHEMA = parse_schema("step int, school_id bigint")

log = logging.getLogger(__name__)


class GroupRun:
    """A single run of a load group. Resumes the group's previous run if it was interrupted.

    The run log is a store with two tables that each completed run appends to: ``steps`` holds each step's
    status, error and totals, and ``schools`` holds the row count per step and school. During a run,
    each step's status is checkpointed to the store's ``notes`` as soon as it is known.
    """

    def __init__(self, workspace: Workspace, name: str, loads: Sequence[Load]):
        self._work = workspace
        self._loads = dict(enumerate(loads, start=1))
        self._log = workspace.store(f"runs/{name}")
        if self._log.notes.get("finished", True):
            self._log.notes = {
                "run_no": self._log.notes.get("run_no", 0) + 1,
                "finished": False,
                "statuses": {},
            }
        self.run_no: int = self._log.notes["run_no"]
        self.statuses: dict[str, str] = self._log.notes["statuses"]
        self.errors: dict[str, str] = {}

    def finish(self, parallel_steps: int) -> None:
        """Run all pending or failed steps, submitting them in order, then write the run log."""
        pending = [
            load
            for load in self._loads.values()
            if self.statuses.get(load.name, FAILED) == FAILED
        ]
        pool = ThreadPoolExecutor(parallel_steps)
        with_session = inheritable_thread_target(self._work.spark)
        try:
            future_to_load = {
                pool.submit(with_session(self._attempt), load): load for load in pending
            }
            for future in as_completed(future_to_load):
                self.statuses[future_to_load[future].name] = future.result()
                self._log.commit()
        finally:
            pool.shutdown(cancel_futures=True)
        self._write_log()

    def steps(self) -> DataFrame:
        """Return this run's log, with one row per step."""
        return (
            self._log.read(STEPS).filter(F.col("run_no") == self.run_no).drop("run_no")
        )

    def schools(self) -> DataFrame:
        """Return ``table_rows`` after this run per loaded step and school, omitting schools with no rows."""
        return (
            self._log.read(SCHOOLS)
            .filter(F.col("run_no") == self.run_no)
            .drop("run_no")
        )

    def each_step(self) -> Column:
        """Return a generator expression that yields ``step``, ``job``, ``status`` and ``error`` for each step."""
        step_structs = [
            F.struct(
                F.lit(step_no).alias("step"),
                F.lit(job_name(load)).alias("job"),
                F.lit(self.statuses[load.name]).alias("status"),
                F.lit(self.errors.get(load.name)).cast("string").alias("error"),
            )
            for step_no, load in self._loads.items()
        ]
        return F.inline(F.array(*step_structs))

    def _attempt(self, load: Load) -> str:
        try:
            if (
                load in OPTIONAL_LOADS
                and self._work.exports.report(*load.reports).isEmpty()
            ):
                return SKIPPED
            load.update(self._work)
        except Exception as error:
            log.exception(
                "%s failed and left its table as it was; the other steps go on",
                job_name(load),
            )
            self.errors[load.name] = f"{type(error).__name__}: {error}".splitlines()[0]
            return FAILED
        return LOADED

    def _write_log(self) -> None:
        spark = self._work.spark
        run_no = F.lit(self.run_no).alias("run_no")
        loaded_tables = [
            load.read(self._work.store(load.name)).select(
                F.lit(step_no).alias("step"), "school_id"
            )
            for step_no, load in self._loads.items()
            if self.statuses[load.name] == LOADED
        ]
        loaded_df = union_by_name(
            [empty_dataframe(spark, _SCHOOLS_SCHEMA), *loaded_tables]
        )
        self._log.append(
            SCHOOLS,
            loaded_df.groupBy(run_no, "step", "school_id").agg(
                F.count("*").alias("table_rows")
            ),
        )

        by_step = self.schools().groupBy("step")
        totals = by_step.agg(
            F.sum("table_rows").alias("table_rows"), F.count("*").alias("schools")
        )
        steps = (
            spark.range(1).select(run_no, self.each_step()).join(totals, "step", "left")
        )
        count_columns = {
            name: F.when(F.col("status") == LOADED, F.zeroifnull(name))
            for name in ("table_rows", "schools")
        }
        self._log.append(STEPS, steps.withColumns(count_columns))
        self._log.notes["finished"] = True
        self._log.commit()


def job_name(load: Load) -> str:
    """Return the job name used for a load in run logs."""
    return "student_email_match" if load is STUDENT_EMAILS else f"{load.name}_load"


def run_group(workspace: Workspace, name: str, parallel_steps: int = 4) -> GroupRun:
    """Run one of ``GROUPS``. A failed step does not stop the others, and no file is loaded twice across groups."""
    run = GroupRun(workspace, name, GROUPS[name])
    run.finish(parallel_steps)
    return run


def weekly_report_run(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the eleven loads that feed the weekly report, and return each step's status and row count."""
    return (
        run_group(Workspace(spark, exports_dir, settings), "weekly_report")
        .steps()
        .drop("error")
    )


def newsletter_run(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the attendance loads that feed the newsletter, and return the status and row count per school and step."""
    workspace = Workspace(spark, exports_dir, settings)
    run = run_group(workspace, "newsletter")
    schools = workspace.exports.table("drop_files").select("school_id").distinct()
    steps = schools.select("school_id", run.each_step()).join(
        run.schools(), ["school_id", "step"], "left"
    )
    is_loaded = F.col("status") == LOADED
    status = F.when(is_loaded & F.col("table_rows").isNull(), "empty").otherwise(
        F.col("status")
    )
    return steps.drop("error").withColumns(
        {"status": status, "table_rows": F.when(is_loaded, F.zeroifnull("table_rows"))}
    )


def daily_attendance_run(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the two date-range loads as of midyear, then again with all batches, against the same tables.

    Returns the number of batches applied and the resulting row count and date range per run, load and school.
    """
    workspace = Workspace(spark, exports_dir, settings)
    loads = GROUPS["daily_attendance"]
    summaries = []
    for run_no, run_workspace in enumerate(
        [workspace.as_of(settings.midyear), workspace], start=1
    ):
        stores_before = {load: workspace.store(load.name) for load in loads}
        run = run_group(run_workspace, "daily_attendance", parallel_steps=1)
        if run.errors:
            raise RuntimeError(f"The daily attendance run did not finish: {run.errors}")
        for load in loads:
            labels = F.lit(run_no).alias("run_no"), F.lit(job_name(load)).alias("job")
            summaries.append(
                _progress_since(stores_before[load], load, workspace).select(
                    *labels, "*"
                )
            )
    return union_by_name(summaries)


def _progress_since(before: Store, load: Load, workspace: Workspace) -> DataFrame:
    after = workspace.store(load.name)
    new_files = (
        anti_join(after.read(FILES_TABLE), before.read(FILES_TABLE), FILE_KEY)
        if before.has(FILES_TABLE)
        else after.read(FILES_TABLE)
    )
    batch_counts = new_files.groupBy("school_id").agg(
        F.count_distinct("run_date").alias("batches")
    )
    table_stats = (
        after.read()
        .groupBy("school_id")
        .agg(
            F.count("*").alias("table_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    schools = workspace.exports.report(*load.reports).select("school_id").distinct()
    summary = schools.join(batch_counts, "school_id", "left").join(
        table_stats, "school_id", "left"
    )
    return summary.fillna(0, subset=["batches", "table_rows"])
