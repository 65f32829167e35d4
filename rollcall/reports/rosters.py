"""Change tracking across roster snapshots, and roster lookups."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.numbers import to_integer
from rollcall.loads.current_roster import DETAIL_COLUMNS, current_roster
from rollcall.loads.students import MEDICAL_COMPLIANCE, ROSTER
from rollcall.operators.batches import with_adjacent_entry_ids
from rollcall.operators.lookups import semi_join, lookup
from rollcall.operators.ranking import keep_max_per_group, last_row_per_group
from rollcall.operators.running import (
    BLOCK_COLUMN,
    with_running_values_by_group,
    running_max,
)
from rollcall.schemas import BATCH_KEY, STUDENT_KEY
from rollcall.session import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace


def get_roster_snapshots(workspace: Workspace) -> DataFrame:
    """Return one row per snapshot and student, with ``details`` and the school's previous and next entry ids.

    Duplicate ids within a snapshot resolve to the row with the greatest (name, year, homeroom).
    """
    roster = ROSTER.table(workspace, having=["id"]).withColumn(
        "details", F.struct(*DETAIL_COLUMNS)
    )
    return with_adjacent_entry_ids(
        materialize(last_row_per_group(roster, [*STUDENT_KEY, "entry_id"], ["details"]))
    )


def roster_changes(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the students added, dropped or changed between each school's consecutive snapshots."""
    snapshots = get_roster_snapshots(Workspace(spark, exports_dir, settings))
    details = F.col("details")
    old = F.col("old")
    new = F.col("new")
    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("entry_id")
    in_previous_snapshot = F.lag("entry_id").over(student_window) == F.col(
        "previous_entry_id"
    )
    is_dropped_next = (
        ~F.lead("entry_id").over(student_window).eqNullSafe(F.col("next_entry_id"))
    )
    compared = snapshots.withColumns(
        {
            "before": F.when(in_previous_snapshot, F.lag(details).over(student_window)),
            "leaves": is_dropped_next,
        }
    )

    def build_transition(entry_id_column: str, before: Column, after: Column) -> Column:
        return F.struct(
            F.col(entry_id_column).alias("entry_id"),
            before.alias("old"),
            after.alias("new"),
        )

    upsert_transition = F.when(
        F.col("previous_entry_id").isNotNull(),
        build_transition("entry_id", F.col("before"), details),
    )
    drop_transition = F.when(
        F.col("leaves"), build_transition("next_entry_id", details, F.lit(None))
    )
    changes = compared.select(
        *STUDENT_KEY, F.inline(F.array(upsert_transition, drop_transition))
    ).filter(~old.eqNullSafe(new))
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("changed")
    )
    diff_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in DETAIL_COLUMNS
    ]
    return changes.select(
        "school_id", "entry_id", "id", change_type.alias("change"), *diff_columns
    )


def roster_history(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish an SCD Type 2 history, merging consecutive snapshots in which a student's details are unchanged.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null while the version is current.
    """
    workspace = Workspace(spark, exports_dir, settings)
    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("entry_id")
    in_previous_snapshot = F.lag("entry_id").over(student_window) == F.col(
        "previous_entry_id"
    )
    is_unchanged = in_previous_snapshot & (
        F.lag("details").over(student_window) == F.col("details")
    )
    versions = (
        get_roster_snapshots(workspace)
        .withColumn("start", F.when(is_unchanged, None).otherwise(F.col("entry_id")))
        .withColumn("valid_from", F.max("start").over(student_window))
        .groupBy(*STUDENT_KEY, "valid_from", "details")
        .agg(
            F.max_by("next_entry_id", "entry_id").alias("valid_to"),
            F.count("*").alias("snapshots"),
        )
        .select(*STUDENT_KEY, "valid_from", "valid_to", "details.*", "snapshots")
    )
    return workspace.store("roster_history").publish(versions)


def student_transfers(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each transfer of a student id between schools, flagging overlapping enrollments."""
    enrollments = current_roster(Workspace(spark, exports_dir, settings))
    # A placeholder id can appear on every school's roster, so sort each id's schools in blocks to limit skew.
    enrollment = F.struct("first_entry_id", "school_id", "last_entry_id", "name")
    block_key = F.struct("first_entry_id", F.shiftright("school_id", 12))
    with_blocks = enrollments.withColumns({"stay": enrollment, BLOCK_COLUMN: block_key})
    with_previous = with_running_values_by_group(
        with_blocks, ["id"], "stay", {"before": running_max(F.col("stay")).before()}
    )
    previous_enrollment = F.col("before")
    return with_previous.filter(previous_enrollment.isNotNull()).select(
        "id",
        previous_enrollment["school_id"].alias("from_school_id"),
        F.col("school_id").alias("to_school_id"),
        previous_enrollment["last_entry_id"].alias("left_entry_id"),
        F.col("first_entry_id").alias("joined_entry_id"),
        (previous_enrollment["last_entry_id"] >= F.col("first_entry_id")).alias(
            "listed_twice"
        ),
        F.coalesce(previous_enrollment["name"] == F.col("name"), F.lit(False)).alias(
            "same_name"
        ),
    )


def roster_for_transcripts(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stored roster history, filtered to students in their school's latest transcript batch."""
    workspace = Workspace(spark, exports_dir, settings)
    batch_students = (
        workspace.exports.table("transcript_rows")
        .select(*BATCH_KEY, "student_id")
        .distinct()
    )
    latest_students = keep_max_per_group(
        batch_students, ["school_id"], "run_date"
    ).withColumn("id", to_integer(F.col("student_id")))
    roster = ROSTER.run(workspace).filter(F.col("id").isNotNull())
    return semi_join(roster, latest_students, STUDENT_KEY).drop("homeroom")


def medical_names_from_roster(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich the list of missing health records with homerooms, and fill null names from the current roster."""
    workspace = Workspace(spark, exports_dir, settings)
    roster = current_roster(workspace).withColumnRenamed("name", "roster_name")
    return lookup(MEDICAL_COMPLIANCE.table(workspace), roster, STUDENT_KEY).select(
        "school_id",
        "entry_id",
        "id",
        F.coalesce("name", "roster_name").alias("name"),
        "homeroom",
        "reason",
        F.col("first_entry_id").isNotNull().alias("on_roster"),
    )
