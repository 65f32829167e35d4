"""Reports on course catalog usage in schedules and transcripts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.numbers import to_integer
from rollcall.functions.text import empty_as_null
from rollcall.loads.academics import SCHEDULES, TRANSCRIPTS, filter_passed_courses
from rollcall.operators.graphs import with_connected_component
from rollcall.operators.lookups import semi_join_any_key, lookup
from rollcall.operators.ranking import most_frequent
from rollcall.schemas import STUDENT_KEY
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace

COURSE_NUMBER_COLUMNS = ("s1_course_number", "s2_course_number")
COURSE_NUMBER_LENGTH = 7


def get_catalog_course_codes(catalog: DataFrame) -> DataFrame:
    """Return the catalog's distinct non-empty course numbers from both semesters as ``code``."""
    return (
        catalog.select(F.explode(F.array(*COURSE_NUMBER_COLUMNS)).alias("code"))
        .filter(F.col("code") != "")
        .distinct()
    )


def catalog_courses_in_use(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the catalog rows for courses that any student has passed, matching either semester's course number."""
    exports = Workspace(spark, exports_dir, settings).exports
    passed_codes = (
        filter_passed_courses(exports.table("transcript_rows"))
        .select("course_code")
        .filter(F.col("course_code") != "")
    )
    return semi_join_any_key(
        exports.table("course_catalog"), COURSE_NUMBER_COLUMNS, passed_codes
    )


def classes_offered(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store each school's class sections with their enrollment and most frequent title, teacher and period."""
    workspace = Workspace(spark, exports_dir, settings)
    section_key = ["school_id", "class_code"]
    enrollments = SCHEDULES.table(workspace, having=["class_code"])
    section_sizes = enrollments.groupBy(*section_key, "semester").agg(
        F.count_distinct("id").alias("students")
    )
    sections = section_sizes.join(
        most_frequent(enrollments, section_key, ["class", "teacher", "period"]),
        section_key,
    )
    sections_with_code = sections.withColumn(
        "code", F.substring("class_code", 1, COURSE_NUMBER_LENGTH)
    )
    catalog_codes = get_catalog_course_codes(
        workspace.exports.table("course_catalog")
    ).withColumn("in_catalog", F.lit(True))
    classes = lookup(sections_with_code, catalog_codes, ["code"]).fillna(
        {"in_catalog": False}
    )
    report_df = classes.select(
        *section_key, "semester", "class", "teacher", "period", "students", "in_catalog"
    )
    return workspace.store("classes_offered").publish(report_df)


def transcript_credit_audit(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum each student's earned credits per subject area.

    Each course is counted once per grade level and term, even if the transcript or catalog contains duplicates.
    """
    transcripts = TRANSCRIPTS.table(
        Workspace(spark, exports_dir, settings), having=["id"]
    )
    courses = transcripts.groupBy(
        *STUDENT_KEY, "course_code", "grade_taken", "term"
    ).agg(
        F.zeroifnull(F.max("credits_earned")).alias("credit"),
        F.coalesce(F.min(empty_as_null("credit_earned_1")), F.lit("Unmatched")).alias(
            "area"
        ),
    )
    area_totals = courses.groupBy(*STUDENT_KEY, "area").agg(
        F.count("*").alias("courses"), F.sum("credit").alias("credits")
    )
    return area_totals.withColumn(
        "total_credits", F.sum("credits").over(Window.partitionBy(*STUDENT_KEY))
    )


def course_code_families(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group course numbers linked by catalog rows into families (connected components), and count students per family."""
    exports = Workspace(spark, exports_dir, settings).exports
    catalog = exports.table("course_catalog")
    transcripts = exports.table("transcript_rows").filter(F.col("course_code") != "")
    student_courses = transcripts.select(
        F.col("course_code").alias("code"), to_integer(F.col("student_id")).alias("id")
    ).distinct()

    edges = catalog.select(
        *[empty_as_null(column).alias(column) for column in COURSE_NUMBER_COLUMNS]
    )
    code_families = with_connected_component(
        get_catalog_course_codes(catalog)
        .union(student_courses.select("code"))
        .distinct(),
        "code",
        edges,
        "family",
    )
    family_sizes = code_families.groupBy("family").agg(
        F.count("*").alias("family_size")
    )
    student_counts = (
        lookup(student_courses, code_families, ["code"])
        .groupBy("family")
        .agg(F.count_distinct("id").alias("family_students"))
    )
    return lookup(
        code_families, family_sizes.join(student_counts, "family", "left"), ["family"]
    ).fillna({"family_students": 0})
