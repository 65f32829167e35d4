"""Load the data quality scorecards for each school's records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.cells import has_content
from rollcall.functions.numbers import without_percent_sign
from rollcall.loads.base import Load
from rollcall.operators.columns import cell, with_cells
from rollcall.operators.fields import (
    INTEGER,
    NUMBER,
    Field,
    copy_text_columns,
    parse_fields,
)
from rollcall.operators.headers import Header
from rollcall.schemas import LINEAGE_SCHEMA, parse_schema
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.modes import Append
from rollcall.workspace import Workspace

# Expected scorecard header row.
SCORECARD_HEADER = Header(
    1, ("Area", "Measure", "Weight", "Errors", "% Error", "Grade")
)

# Dashboards use these area and measure names to look up a scorecard's totals.
SUMMARY_AREA = "total"
SUMMARY_MEASURES = ("totalErrors", "totalPercentErrors", "dataQualityGrade")


def parse_scorecard_measures(lines: DataFrame) -> DataFrame:
    """Parse the non-empty lines after the scorecard header into typed columns."""
    measures_df = parse_fields(
        with_cells(lines.filter(F.col("line_no") > SCORECARD_HEADER.line_no)).filter(
            has_content(F.col("cells"))
        ),
        weight=Field(without_percent_sign(cell(2)), NUMBER),
        error_count=Field(cell(3), INTEGER),
        percent_error=Field(without_percent_sign(cell(4)), NUMBER),
    )
    return copy_text_columns(
        measures_df, {"quality_area": cell(0), "measure": cell(1), "grade": cell(5)}
    )


def get_scorecard_files(lines: DataFrame, drop_files_df: DataFrame) -> DataFrame:
    """Return one row per scorecard file with its manually entered ``typed_totals``, if any."""
    totals_df = drop_files_df.select("file_id", "typed_totals").filter(
        F.col("typed_totals").isNotNull()
    )
    return (
        lines.filter(F.col("line_no") == 1)
        .select(*LINEAGE_SCHEMA.names)
        .join(totals_df, "file_id", "left")
    )


def clean_scorecards(lines: DataFrame, work: Workspace) -> DataFrame:
    """Parse each scorecard's measures and add three summary rows from the manually entered totals."""
    files_df = get_scorecard_files(lines, work.exports.table("drop_files"))
    numeric_totals = F.when(
        F.col("measure") != SUMMARY_MEASURES[-1], F.col("typed_totals")
    )
    summary_df = files_df.withColumn(
        "measure", F.explode(F.lit(list(SUMMARY_MEASURES)))
    ).withColumns(
        {
            "quality_area": F.lit(SUMMARY_AREA),
            "error_count": numeric_totals["error_count"],
            "percent_error": numeric_totals["percent_error"],
            "grade": F.col("typed_totals.grade"),
        }
    )
    return work.exports.with_week(
        parse_scorecard_measures(lines).unionByName(
            summary_df, allowMissingColumns=True
        )
    )


DATA_QUALITY = Load(
    name="data_quality",
    reports=("data_quality",),
    schema=parse_schema(
        "school_id bigint, file_id bigint, quality_area string, measure string, weight double, error_count bigint, "
        "percent_error double, grade string, week string"
    ),
    clean=clean_scorecards,
    mode=Append(),
)


def data_quality_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append each data quality scorecard, plus three summary rows with its manually entered totals."""
    return DATA_QUALITY.run(Workspace(spark, exports_dir, settings))
