"""Loads for student account balances from printed statements and balance lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.cells import has_content
from rollcall.functions.numbers import dollars_in, without_parentheses
from rollcall.functions.school import entry_id
from rollcall.functions.text import extract_after_prefix, empty_as_null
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
from rollcall.operators.running import (
    with_running_values,
    assign_blocks,
    forward_fill,
    with_next_line,
)
from rollcall.schemas import parse_schema
from rollcall.session import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.csv_files import write_csv
from rollcall.sinks.modes import Append, OverwriteSchool
from rollcall.workspace import Workspace

# Statement template text. Whitespace is significant.
GREETING = "To the parent/guardian of:"
AMOUNT_SENTENCE = (
    "This is a current statement of your account.  The total amount due is  "
)
AMOUNT_SENTENCE_PREFIX = "This is a"

# Expected header row of a balance list.
BALANCE_LIST_HEADER = Header(1, ("name", "id", "yog", "balance"))


def extract_statement_lines(lines: DataFrame) -> DataFrame:
    """Return the lines after the title that contain an ``id_text``, the amount-due ``sentence``, or both."""
    sentence = F.when(cell(1).startswith(AMOUNT_SENTENCE_PREFIX), cell(1))
    extracted = with_cells(lines.filter(F.col("line_no") > 1)).withColumns(
        {"id_text": empty_as_null(cell(3)), "sentence": sentence}
    )
    return extracted.drop("cells").dropna(how="all", subset=["id_text", "sentence"])


def extract_amounts_due(statements: DataFrame) -> DataFrame:
    """Parse the ``balance`` and forward-filled ``id`` for each sentence from :func:`extract_statement_lines`."""
    filled = with_running_values(statements, id_text=forward_fill(F.col("id_text")))
    amount_lines = filled.filter(F.col("sentence").isNotNull()).withColumn(
        "balance", dollars_in(F.col("sentence"))
    )
    return parse_fields(amount_lines, id=Field("id_text", INTEGER, required=True))


def clean_statements(lines: DataFrame, work: Workspace) -> DataFrame:
    """Return one row per amount due, with the student id from its statement."""
    return extract_amounts_due(extract_statement_lines(lines)).withColumn(
        "entry_id", entry_id()
    )


def clean_balance_list(lines: DataFrame, work: Workspace) -> DataFrame:
    """Parse a balance list into typed columns, treating parenthesized amounts (credits) as negative."""
    balances = parse_fields(
        with_cells(lines.filter(F.col("line_no") > BALANCE_LIST_HEADER.line_no)).filter(
            has_content(F.col("cells"))
        ),
        id=Field(cell(1), INTEGER),
        yog=Field(cell(2), INTEGER),
        balance=Field(without_parentheses(cell(3)), NUMBER),
    )
    return copy_text_columns(balances, {"name": cell(0)})


def extract_letter_balances(lines: DataFrame) -> DataFrame:
    """Pair the name below each greeting with the letter's first amount due, kept as a string."""
    is_greeting = F.coalesce(cell(1).contains(GREETING), F.lit(False))
    balance = F.when(~is_greeting, extract_after_prefix(cell(1), AMOUNT_SENTENCE))
    events = with_cells(assign_blocks(lines)).withColumns(
        {"greets": is_greeting, "balance": balance}
    )
    events = events.filter(F.col("greets") | F.col("balance").isNotNull())
    events = with_next_line(events, with_cells(lines), addressee=empty_as_null(cell(2)))

    # A greeting sets the pending name and an amount clears it, so each amount depends only on the previous event.
    pending_name = F.struct(F.when(F.col("greets"), F.col("addressee")).alias("name"))
    paired = with_running_values(events, offer=forward_fill(pending_name).before())
    return paired.select(
        "school_id", "file_id", "line_no", "offer.name", "balance"
    ).dropna(subset=["name", "balance"])


STATEMENT_BALANCES = Load(
    name="statement_balances",
    reports=("statements",),
    schema=parse_schema(
        "school_id bigint, file_id bigint, line_no bigint, entry_id bigint, id bigint, balance double"
    ),
    clean=clean_statements,
    mode=OverwriteSchool(),
)

SIGNED_BALANCES = Load(
    name="signed_balances",
    reports=("balance_list",),
    schema=parse_schema(
        "school_id bigint, file_id bigint, line_no bigint, run_date date, name string, id bigint, yog bigint, "
        "balance double"
    ),
    clean=clean_balance_list,
    mode=Append(),
)


def statement_balances_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite each school's balances with the amounts due on its latest printed statements.

    The student id appears once, above the amount, and is forward-filled. Rows with a missing or
    malformed id are quarantined; rows whose amount cannot be parsed are kept with a null balance.
    """
    return STATEMENT_BALANCES.run(Workspace(spark, exports_dir, settings))


def signed_balances_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append every balance list, with credits as negative amounts.

    Lines with a malformed id, year of graduation or amount are quarantined.
    """
    return SIGNED_BALANCES.run(Workspace(spark, exports_dir, settings))


def letter_balances_export(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export each letter's addressee and first amount due as CSV, skipping the write if there are no rows."""
    work = Workspace(spark, exports_dir, settings)
    balances = materialize(extract_letter_balances(work.exports.lines("statements")))
    if not balances.isEmpty():
        export_df = balances.select("name", "balance").toDF("NAME", "BALANCE")
        write_csv(export_df, work.output_folder("csv", "letter_balances"))
    return balances
