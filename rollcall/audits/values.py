"""Value-level audits of the raw exports across all batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import to_clock_time
from rollcall.functions.numbers import to_integer
from rollcall.functions.sketches import distinct_sketch
from rollcall.functions.text import is_blank
from rollcall.loads.academics import TRANSCRIPT_FIELDS
from rollcall.loads.marks import HALF_DAY_FIELDS, MARK_FIELDS
from rollcall.loads.students import ROSTER_FIELDS
from rollcall.operators.columns import union_by_name
from rollcall.operators.fields import CLOCK_TIME, Field
from rollcall.operators.lookups import anti_join
from rollcall.schemas import STUDENT_KEY, report_columns
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace

TYPED_FIELDS = {
    "attendance_marks": MARK_FIELDS,
    "half_day_marks": HALF_DAY_FIELDS,
    "roster_rows": ROSTER_FIELDS,
    "transcript_rows": TRANSCRIPT_FIELDS,
}
STUDENT_TABLES = (
    "attendance_marks",
    "behavior_events",
    "behavior_referrals",
    "half_day_marks",
    "schedule_rows",
    "transcript_rows",
)
PROFILED_TABLES = ("attendance_marks", "schedule_rows", "transcript_rows")
MERGE_BUCKETS = 256


def standard_times(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize the time of each half-day row to HH:MM:SS and flag unparseable values."""
    mark_time = F.col("mark_time")
    exports = Workspace(spark, exports_dir, settings).exports
    marks = exports.table("half_day_marks").select("file_id", "student_id", mark_time)
    return marks.withColumns(
        {
            "standard_time": to_clock_time(mark_time),
            "unreadable": CLOCK_TIME.fails(mark_time),
        }
    )


def rejected_values(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the values that the loads cannot parse, per file and column, for schools to correct."""
    workspace = Workspace(spark, exports_dir, settings)
    failures = [
        _find_invalid_values(
            workspace.exports.table(table), list(fields.values())
        ).withColumn("source_table", F.lit(table))
        for table, fields in TYPED_FIELDS.items()
    ]
    grouped_failures = union_by_name(failures).groupBy(
        "source_table", "school_id", "file_id", "column_name", "raw_value"
    )
    return workspace.store("rejected_values").publish(
        grouped_failures.agg(F.count("*").alias("row_count"))
    )


def _find_invalid_values(df: DataFrame, fields: list[Field]) -> DataFrame:
    invalid_value_exprs = {
        field.source: F.when(field.form.fails(field.text), field.text)
        for field in fields
    }
    unpivoted = df.withColumns(invalid_value_exprs).unpivot(
        ["school_id", "file_id"], list(invalid_value_exprs), "column_name", "raw_value"
    )
    return unpivoted.dropna(subset=["raw_value"])


def unknown_students(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find student IDs that appear in reports but in none of the school's rosters, with their source tables."""
    exports = Workspace(spark, exports_dir, settings).exports
    student_id = to_integer(F.col("student_id")).alias("id")

    def get_student_references(table: str) -> DataFrame:
        return exports.table(table).select(
            "school_id", student_id, "run_date", F.lit(table).alias("source")
        )

    sources = [
        F.when(F.bool_or(F.col("source") == table), table)
        for table in sorted(STUDENT_TABLES)
    ]
    students = (
        union_by_name(map(get_student_references, STUDENT_TABLES))
        .groupBy(*STUDENT_KEY)
        .agg(
            F.count("id").alias("row_count"),
            F.array_compact(F.array(*sources)).alias("sources"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
        .filter(F.col("row_count") > 0)
    )
    return anti_join(students, get_student_references("roster_rows"), STUDENT_KEY)


def approx_column_profile(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each column of the large exports by month: blank count, max length and approximate distinct count.

    A sudden change in any metric indicates that a source system has changed.
    """
    exports = Workspace(spark, exports_dir, settings).exports

    def build_partial_profiles(table: str) -> DataFrame:
        # Month has low cardinality, so salt the key and merge sketches in two stages to spread the work across tasks.
        salted = exports.table(table).withColumn(
            "lane", F.spark_partition_id() % MERGE_BUCKETS
        )
        grouped = salted.groupBy(
            F.trunc("run_date", "month").alias("run_month"), "lane"
        )
        partial_profiles = grouped.agg(
            F.array(*map(_profile_column, report_columns(table))).alias("columns")
        )
        return partial_profiles.select(
            F.lit(table).alias("source_table"), "run_month", F.inline_outer("columns")
        )

    profiles = union_by_name(map(build_partial_profiles, PROFILED_TABLES))
    return profiles.groupBy("source_table", "run_month", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("blank_count").alias("blank_count"),
        F.max("max_length").alias("max_length"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
    )


def _profile_column(name: str) -> Column:
    value = F.col(name)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(is_blank(value)).alias("blank_count"),
        F.max(F.length(value)).alias("max_length"),
        distinct_sketch(value).alias("sketch"),
    )
