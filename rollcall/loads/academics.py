"""Loads for schedules, grades, assignment counts and transcripts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.cells import compact_cells, split_cells
from rollcall.functions.numbers import to_integer
from rollcall.functions.school import (
    entry_id,
    period_label,
    semester_of_class,
    term_of_course,
)
from rollcall.functions.text import coalesce_blank, words
from rollcall.loads.base import Load
from rollcall.operators.columns import cell, with_columns_evaluated_once, with_cells
from rollcall.operators.fields import (
    INTEGER,
    NUMBER,
    REJECTION,
    Field,
    copy_text_columns,
    parse_fields,
    reject,
)
from rollcall.operators.lookups import lookup_with_fallback
from rollcall.schemas import parse_schema
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.modes import Append, OverwriteSchool
from rollcall.workspace import Workspace

SCHEDULE_TEXT_COLUMNS = {
    "class_code": "class_code",
    "class": "class_title",
    "teacher": "teacher_name",
    "period": "class_schedule",
}

GRADE_COUNT_COLUMNS = (
    "num_a",
    "num_b",
    "num_c",
    "num_d",
    "num_f",
    "num_blank",
    "special_codes",
    "num_grades",
)

# Final grades that earn no credit: in progress ("/") and failed ("F").
NON_PASSING_GRADES = ("/", "F")

TRANSCRIPT_FIELDS = {
    "id": Field("student_id", INTEGER),
    "grade_taken": Field("grade_taken", INTEGER),
    "credits_possible": Field("credits_possible", NUMBER),
    "credits_earned": Field("credits_earned", NUMBER),
}
TRANSCRIPT_TEXT_COLUMNS = {
    "name": "student_name",
    "course_code": "course_code",
    "course_name": "course_name",
    "final_grade": "final_grade",
    "teacher": "teacher_name",
    "school": "school_name",
    "course_section": "course_section",
}


def clean_schedules(rows: DataFrame, work: Workspace) -> DataFrame:
    """Parse each enrollment's student, class, teacher and period, and derive the semester from the class code."""
    enrollments = copy_text_columns(
        parse_fields(rows, id=Field("student_id", INTEGER)), SCHEDULE_TEXT_COLUMNS
    )
    semester = semester_of_class(F.col("class_code"))
    return enrollments.withColumns(
        {
            "entry_id": entry_id(),
            "semester": semester,
            "sy": F.lit(work.settings.school_year),
        }
    )


def clean_grades(lines: DataFrame, work: Workspace) -> DataFrame:
    """Keep lines with a student id and split grades such as ``91.5 A``, which may be shifted one cell right."""
    parsed = with_columns_evaluated_once(
        with_cells(lines),
        {"id": to_integer(cell(4)), "pieces": words(coalesce_blank(cell(9), cell(10)))},
    )
    grades = parse_fields(
        parsed.filter(F.col("id").isNotNull()),
        grade_percent=Field(F.get("pieces", 0), NUMBER),
    )
    grades = reject(
        grades, F.size("pieces") > 2, "the grade is more than a percentage and a letter"
    )
    derived_columns = {
        "entry_id": entry_id(),
        "yog": to_integer(cell(0)),
        "letter_grade": F.get("pieces", 1),
        "sy": F.lit(work.settings.school_year),
        "date": F.lit(None),
    }
    grades_with_text = copy_text_columns(
        grades, {"name": cell(1), "course": cell(5), "teacher": cell(7)}
    )
    return work.exports.with_week(grades_with_text.withColumns(derived_columns))


def clean_assignments(lines: DataFrame, work: Workspace) -> DataFrame:
    """Remove empty cells so that values can be parsed by position, and drop subtotal rows."""
    data_lines = lines.filter(F.col("line_no") > 2)
    compacted = with_columns_evaluated_once(
        data_lines, {"cells": compact_cells(split_cells(F.col("line_text")))}
    )
    assignments = compacted.filter(~cell(0).rlike("(?i)totals"))
    count_fields = {
        name: Field(cell(i), INTEGER, required=True)
        for i, name in enumerate(GRADE_COUNT_COLUMNS, start=4)
    }
    text_columns = {
        "teacher": cell(0),
        "class": cell(1),
        "period": period_label(cell(2)),
        "assignment": cell(3),
    }
    return parse_fields(assignments, **count_fields).withColumns(
        {"entry_id": entry_id(), "term": F.lit("-"), **text_columns}
    )


def filter_passed_courses(transcript_rows: DataFrame) -> DataFrame:
    """Return the raw transcript rows with a passing final grade."""
    return transcript_rows.filter(~F.col("final_grade").isin("", *NON_PASSING_GRADES))


def clean_transcripts(rows: DataFrame, work: Workspace) -> DataFrame:
    """Parse passed courses and enrich them from the catalog, joining on either semester's course number."""
    courses = copy_text_columns(
        parse_fields(filter_passed_courses(rows), **TRANSCRIPT_FIELDS),
        TRANSCRIPT_TEXT_COLUMNS,
    )
    # Null the join key of rejected rows so that a duplicate catalog entry cannot quarantine them twice.
    join_key = F.when(F.col(REJECTION).isNull(), F.col("course_code"))
    courses = courses.withColumns(
        {"number": join_key, "term": term_of_course(F.col("course_name"))}
    )
    catalog = work.exports.table("course_catalog")
    return lookup_with_fallback(
        courses,
        "number",
        catalog,
        "s1_course_number",
        "s2_course_number",
        decisive="title",
    )


SCHEDULES = Load(
    name="schedules",
    reports=("schedule_rows",),
    schema=parse_schema(
        "school_id bigint, entry_id bigint, id bigint, class_code string, class string, teacher string, "
        "period string, semester string, sy string"
    ),
    clean=clean_schedules,
    mode=OverwriteSchool(),
    columns=("student_id", *SCHEDULE_TEXT_COLUMNS.values()),
)

GRADES = Load(
    name="grades",
    reports=("grades",),
    schema=parse_schema(
        "school_id bigint, file_id bigint, line_no bigint, entry_id bigint, week string, date date, id bigint, "
        "name string, yog bigint, course string, teacher string, grade_percent double, letter_grade string, sy string"
    ),
    clean=clean_grades,
    mode=Append(),
)

ASSIGNMENT_COUNTS = Load(
    name="assignment_counts",
    reports=("assignments",),
    schema=parse_schema(
        "school_id bigint, file_id bigint, line_no bigint, entry_id bigint, term string, teacher string, "
        "class string, period string, assignment string, "
        + ", ".join(f"{name} bigint" for name in GRADE_COUNT_COLUMNS)
    ),
    clean=clean_assignments,
    mode=Append(),
)

TRANSCRIPTS = Load(
    name="transcripts",
    reports=("transcript_rows",),
    schema=parse_schema(
        "school_id bigint, name string, id bigint, grade_taken bigint, course_code string, course_name string, "
        "credits_possible double, final_grade string, teacher string, credits_earned double, school string, "
        "course_section string, term string, title string, s1_course_number string, s2_course_number string, "
        "credit_earned_1 string, credit_earned_2 string, credit_earned_3 string, credit_earned_4 string, "
        "credit_earned_5 string"
    ),
    clean=clean_transcripts,
    mode=OverwriteSchool(),
    columns=(
        "student_id",
        "grade_taken",
        "credits_possible",
        "credits_earned",
        *TRANSCRIPT_TEXT_COLUMNS.values(),
    ),
)


def schedules_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite each school's student schedules with its latest export.

    The semester is derived from the class code. Enrollments with a malformed student id are
    quarantined; those with a missing id are kept.
    """
    return SCHEDULES.run(Workspace(spark, exports_dir, settings))


def grades_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append each student's current percentage and letter grade per course.

    The report has no date, so ``date`` is null and ``entry_id`` identifies when a grade was current.
    """
    return GRADES.run(Workspace(spark, exports_dir, settings))


def assignment_counts_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append letter grade counts per assignment. Lines with a missing count are quarantined."""
    return ASSIGNMENT_COUNTS.run(Workspace(spark, exports_dir, settings))


def transcripts_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite each school's passed courses, enriched with the title and subject areas from the catalog.

    Courses are joined on the first-semester course number, falling back to the second-semester
    number if that yields no title. Duplicate catalog rows produce duplicate course rows.
    """
    return TRANSCRIPTS.run(Workspace(spark, exports_dir, settings))
