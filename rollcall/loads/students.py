"""Load student data: rosters, the all-students register, email accounts and medical compliance records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.cells import has_content
from rollcall.functions.school import entry_id
from rollcall.functions.text import empty_as_null, first_match
from rollcall.loads.base import Load
from rollcall.operators.columns import cell, with_cells
from rollcall.operators.fields import (
    INTEGER,
    US_DATE,
    Field,
    copy_text_columns,
    parse_fields,
)
from rollcall.operators.lookups import skew_safe_left_join
from rollcall.schemas import parse_schema
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.modes import Append, ArchiveOnly, FullRefresh, OverwriteSchool
from rollcall.workspace import Workspace

ROSTER_FIELDS = {"id": Field("student_id", INTEGER), "yog": Field("yog", INTEGER)}

# Status and org unit prefix that identify a current student's email account.
ACTIVE_STATUS = "Active"
STUDENT_UNIT_PREFIX = "/Students/Class of"

# Patterns for medical notes such as "Student # 12345678 is not compliant for Dental Exam".
NOTE_ID_PATTERN = "Student # ([0-9]+)"
NOTE_REASON_PATTERN = "(?s)compliant for (.*)"


def clean_roster(rows: DataFrame, work: Workspace) -> DataFrame:
    """Parse the ID, name, graduation year and homeroom, and add the snapshot's ``entry_id``."""
    students_df = copy_text_columns(
        parse_fields(rows, **ROSTER_FIELDS),
        {"name": "student_name", "homeroom": "homeroom"},
    )
    return students_df.withColumn("entry_id", entry_id(suffix=1))


def clean_all_students(lines: DataFrame, work: Workspace) -> DataFrame:
    """Extract six of the register's seventeen columns by position."""
    students_df = parse_fields(
        with_cells(lines.filter(F.col("line_no") > 1)).filter(
            has_content(F.col("cells"))
        ),
        id=Field(cell(1), INTEGER, required=True),
        dob=Field(cell(5), US_DATE),
        yog=Field(cell(12), INTEGER, required=True),
        graduation_date=Field(cell(15), US_DATE),
    )
    return copy_text_columns(students_df, {"name": cell(0), "enrollment": cell(11)})


def get_active_student_accounts(accounts_df: DataFrame) -> DataFrame:
    """Return active student email accounts, with ``name`` in the roster's "Last, First" format."""
    is_active = (F.col("account_status") == ACTIVE_STATUS) & F.col(
        "org_unit"
    ).startswith(STUDENT_UNIT_PREFIX)
    full_name = F.concat(
        empty_as_null("last_name"), F.lit(", "), empty_as_null("first_name")
    )
    return accounts_df.filter(is_active).withColumn("name", full_name)


def clean_student_emails(rows: DataFrame, work: Workspace) -> DataFrame:
    """Left join active student accounts to the stored roster on school and name to add every matching ID."""
    roster_df = ROSTER.run(work).select("school_id", "name", "id")
    joined_df = skew_safe_left_join(
        get_active_student_accounts(rows), roster_df, ["school_id", "name"]
    )
    return copy_text_columns(joined_df, {"email_address": "email_address"}).withColumn(
        "entry_id", entry_id()
    )


def clean_medical_notes(rows: DataFrame, work: Workspace) -> DataFrame:
    """Extract the student ID from anywhere in a note, and the non-compliance reason from its last line."""
    notes = F.col("notes")
    last_line = F.substring_index(F.regexp_replace(notes, r"\n\z", ""), "\n", -1)
    extracted_df = rows.withColumns(
        {
            "id_text": first_match(notes, NOTE_ID_PATTERN),
            "reason": first_match(last_line, NOTE_REASON_PATTERN),
        }
    )
    parsed_df = parse_fields(extracted_df, id=Field("id_text", INTEGER, required=True))
    return copy_text_columns(parsed_df, {"name": "student_name"}).withColumn(
        "entry_id", entry_id()
    )


ROSTER = Load(
    name="roster",
    reports=("roster_rows",),
    schema=parse_schema(
        "school_id bigint, entry_id bigint, id bigint, name string, yog bigint, homeroom string"
    ),
    clean=clean_roster,
    mode=Append(),
    columns=("student_name", "student_id", "yog", "homeroom"),
)

ALL_STUDENTS = Load(
    name="all_students",
    reports=("all_students",),
    schema=parse_schema(
        "school_id bigint, file_id bigint, line_no bigint, name string, id bigint, dob date, enrollment string, "
        "yog bigint, graduation_date date"
    ),
    clean=clean_all_students,
    mode=FullRefresh(),
)

STUDENT_EMAILS = Load(
    name="student_emails",
    reports=("mail_accounts",),
    schema=parse_schema(
        "school_id bigint, entry_id bigint, id bigint, email_address string"
    ),
    clean=clean_student_emails,
    mode=ArchiveOnly(),
    columns=("first_name", "last_name", "email_address", "org_unit", "account_status"),
)

MEDICAL_COMPLIANCE = Load(
    name="medical_compliance",
    reports=("medical_notes",),
    schema=parse_schema(
        "school_id bigint, entry_id bigint, id bigint, name string, reason string"
    ),
    clean=clean_medical_notes,
    mode=OverwriteSchool(),
    columns=("notes",),
)


def roster_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append each roster snapshot to the roster history, using its run date with the suffix 1 as ``entry_id``.

    All snapshots are retained, including duplicates, so that changes can be traced later. Rows with an
    unparseable ID or graduation year are quarantined.
    """
    return ROSTER.run(Workspace(spark, exports_dir, settings))


def all_students_rebuild(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fully refresh the table of current and former students from each school's latest register.

    Lines with a missing ID or graduation year, or with an invalid date, are quarantined.
    """
    return ALL_STUDENTS.run(Workspace(spark, exports_dir, settings))


def student_email_match(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match active student email accounts to roster IDs by exact full name, and archive the result.

    An account appears once per matching roster row across all snapshots, or once with a null ID. The result is
    recomputed from the stored roster, so late-arriving rosters still supply IDs; the archive keeps the first result.
    """
    return STUDENT_EMAILS.run(Workspace(spark, exports_dir, settings))


def medical_compliance_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite each school's list of missing medical records; notes without an ID are quarantined."""
    return MEDICAL_COMPLIANCE.run(Workspace(spark, exports_dir, settings))
