"""Load and export daily attendance code counts per cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.numbers import to_integer
from rollcall.loads.base import Load
from rollcall.operators.fields import copy_text_columns
from rollcall.operators.headers import Header
from rollcall.operators.pivot import pivot_as_csv, pivot_measures, reject_duplicate_keys
from rollcall.schemas import parse_schema
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.csv_files import write_csv_lines
from rollcall.sinks.modes import Append
from rollcall.workspace import Workspace

# The export's header row follows three title lines.
TOTALS_HEADER = Header(4, ("YOG 2024", "Code", "Excused", "Unexcused"))

# Absent, half day and tardy.
MAIN_CODES = ("A", "H", "T")
MEASURES = ("Excused", "Unexcused")
COHORT_KEY = ("school_id", "file_id", "cohort")


def clean_daily_totals(lines: DataFrame, work: Workspace) -> DataFrame:
    """Drop subtotal rows, which have no code, and reject duplicate (cohort, code) keys within a file."""
    totals_df = copy_text_columns(
        lines,
        {"cohort": TOTALS_HEADER.cell("YOG 2024"), "code": TOTALS_HEADER.cell("Code")},
    )
    counts = {
        measure.lower(): to_integer(TOTALS_HEADER.cell(measure)) for measure in MEASURES
    }
    detail_df = totals_df.filter(F.col("code").isNotNull()).withColumns(counts)
    return reject_duplicate_keys(
        detail_df,
        ["file_id", "cohort", "code"],
        "the file lists this cohort and code more than once",
    )


DAILY_TOTALS = Load(
    name="daily_totals",
    reports=("daily_totals",),
    schema=parse_schema(
        "school_id bigint, file_id bigint, cohort string, code string, excused bigint, unexcused bigint"
    ),
    clean=clean_daily_totals,
    mode=Append(),
    header=TOTALS_HEADER,
)


def daily_totals_pivot_export(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot daily totals to one row per file and cohort, and export them as CSV.

    The export has ``<code>-Excused`` and then ``<code>-Unexcused`` columns for every code found. The
    returned DataFrame has a fixed schema covering codes A, H and T. Values are not summed.
    """
    work = Workspace(spark, exports_dir, settings)
    totals_df = DAILY_TOTALS.run(work).withColumnsRenamed(
        {measure.lower(): measure for measure in MEASURES}
    )
    write_csv_lines(
        pivot_as_csv(totals_df, COHORT_KEY, "code", MEASURES),
        work.output_folder("csv", DAILY_TOTALS.name),
    )
    pivoted_df = pivot_measures(totals_df, COHORT_KEY, "code", MAIN_CODES, MEASURES)
    return pivoted_df.toDF(
        *[name.lower().replace("-", "_") for name in pivoted_df.columns]
    )
