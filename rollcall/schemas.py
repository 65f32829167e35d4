"""The shared keys, and the schemas of the raw tables. Report columns are always text; loads type them."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A batch is what one school dropped of one report for one run date. It may span several files.
BATCH_KEY = ("school_id", "run_date")
FILE_KEY = ("file_id", *BATCH_KEY)

# An id follows a student to another school, but each school keeps its own record of them.
STUDENT_KEY = ("school_id", "id")

_TYPES = {
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def parse_schema(declaration: str) -> StructType:
    """A flat schema from ``"name type, ..."``. Unlike ``fromDDL``, this needs no session."""
    pairs = (column.split() for column in declaration.split(","))
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, type_name in pairs]
    )


def extend_schema(schema: StructType, more: StructType) -> StructType:
    """The schema, followed by those fields of the other that it lacks."""
    return StructType(
        [*schema, *[field for field in more if field.name not in schema.names]]
    )


def _string_fields(names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names.split()]


LINEAGE_SCHEMA = parse_schema("file_id bigint, school_id bigint, run_date date")

# A row that could not be used: where it came from, why it was rejected and what it said.
QUARANTINE_SCHEMA = StructType(
    [
        *LINEAGE_SCHEMA,
        *parse_schema("line_no bigint, rejection string, source_text string"),
    ]
)

# Reports with one header line and one record per row. Each has a raw table of its own.
REPORT_COLUMNS = {
    "attendance_marks": _string_fields(
        "student_name student_id mark_date mark_code class_code class_title class_period tardy_flag absent_flag yog"
    ),
    "half_day_marks": _string_fields(
        "mark_date student_name grade_level student_id mark_code mark_time absent_flag tardy_flag excused_flag "
        "pcnt_abs other_note"
    ),
    "roster_rows": _string_fields(
        "student_name student_id yog homeroom grade_level gender birth_date"
    ),
    "schedule_rows": _string_fields(
        "last_name first_name middle_name student_id special_ed grade_level homeroom class_code class_title "
        "teacher_name class_schedule inclusion_flag section_type classroom seats_taken seats_max"
    ),
    "transcript_rows": _string_fields(
        "student_name student_id year_taken grade_taken course_code course_name credits_earned term_label "
        "final_grade course_section teacher_name credits_possible school_name"
    ),
    "behavior_events": _string_fields(
        "event_date student_id student_name grade_level race ethnicity gender event_group event_type class_title "
        "teacher_name is_resolved event_points event_comment"
    ),
    "behavior_referrals": _string_fields(
        "referral_date student_id student_name grade_level race ethnicity gender referral_name teacher_that_created "
        "teacher_that_resolved referral_comment is_resolved is_resolved_comment outcome_name"
    ),
    "medical_notes": _string_fields("school_name notes student_name"),
    "mail_accounts": _string_fields(
        "first_name last_name email_address org_unit account_status last_sign_in account_ref"
    ),
}

# The report type of the files that an outside service leaves in nested folders.
NESTED_EXPORT = "nested_export"

MANUAL_TOTALS_SCHEMA = parse_schema(
    "error_count bigint, percent_error double, grade string"
)

_LINES_SCHEMA = StructType(
    [
        *LINEAGE_SCHEMA,
        *parse_schema("report_type string, line_no bigint, line_text string"),
    ]
)

SCHEMAS = {
    **{
        report: StructType([*LINEAGE_SCHEMA, *columns])
        for report, columns in REPORT_COLUMNS.items()
    },
    "report_lines": _LINES_SCHEMA,
    "export_lines": _LINES_SCHEMA,
    "export_files": StructType(
        [
            *LINEAGE_SCHEMA,
            *parse_schema(
                "report_type string, file_name string, crlf boolean, week_label string"
            ),
        ]
    ),
    "drop_files": StructType(
        [
            *LINEAGE_SCHEMA,
            *parse_schema(
                "report_type string, file_path string, arrived_at timestamp, week_label string"
            ),
            StructField("typed_totals", MANUAL_TOTALS_SCHEMA),
        ]
    ),
    "course_catalog": StructType(
        _string_fields(
            "title s1_course_number s2_course_number "
            "credit_earned_1 credit_earned_2 credit_earned_3 credit_earned_4 credit_earned_5"
        )
    ),
}


def report_columns(report: str) -> list[str]:
    """The names of a row report's own columns."""
    return [field.name for field in REPORT_COLUMNS[report]]
