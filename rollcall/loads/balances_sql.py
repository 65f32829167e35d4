"""DuckDB reference queries for the balance tables."""

from rollcall.functions.forms_sql import (
    ENTRY_ID,
    cell,
    integer,
    latest,
    lines_of,
    number,
    sound,
    text,
    trimmed,
)
from rollcall.loads.balances import AMOUNT_SENTENCE, GREETING


def amounts_due_sql(statements: str) -> str:
    """Build a subquery that selects the amount-due lines with their ``id`` and ``balance``."""
    amount = rf"regexp_extract({cell(1)}, '\$ ([0-9,]+\.[0-9][0-9])', 1)"
    return f"""(
WITH filled AS (
    SELECT *, last_value({text(cell(3))} IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no) AS id_text
    FROM {statements} WHERE line_no > 1)
SELECT *, {integer("id_text")} AS id, try_cast(replace({amount}, ',', '') AS DOUBLE) AS balance
FROM filled WHERE starts_with({cell(1)}, 'This is a') AND {integer("id_text")} IS NOT NULL)"""


STATEMENT_BALANCES_SQL = f"""
SELECT school_id, file_id, line_no, {ENTRY_ID} AS entry_id, id, balance
FROM {amounts_due_sql(latest(lines_of("statements")))}
"""

SIGNED_BALANCES_SQL = f"""
WITH signed AS (
    SELECT *, replace(replace(replace({cell(3)}, '(', '-'), ')', ''), ',', '') AS amount
    FROM {lines_of("balance_list")} WHERE line_no > 1 AND array_to_string(cells, '') <> '')
SELECT school_id, file_id, line_no, run_date, {text(cell(0))} AS name, id, yog, balance
FROM (SELECT *, {integer(cell(1))} AS id, {integer(cell(2))} AS yog, {number("amount")} AS balance FROM signed)
WHERE {sound("id", cell(1))} AND {sound("yog", cell(2))} AND {sound("balance", "amount")}
"""

LETTER_BALANCES_SQL = f"""
WITH marked AS (
    SELECT *, contains({cell(1)}, '{GREETING}') AS greets,
           lead({text(cell(2))}) OVER (PARTITION BY file_id ORDER BY line_no) AS addressee,
           {trimmed(f"substr({cell(1)}, {len(AMOUNT_SENTENCE) + 1})")} AS balance
    FROM {lines_of("statements")}),
letters AS (
    SELECT *, max(line_no) FILTER (greets) OVER (PARTITION BY file_id ORDER BY line_no) AS greeting_line FROM marked)
SELECT l.school_id, l.file_id, l.line_no, g.addressee AS name, l.balance
FROM (SELECT * FROM letters WHERE NOT greets AND starts_with({cell(1)}, '{AMOUNT_SENTENCE}') AND balance <> '') l
JOIN marked g ON g.file_id = l.file_id AND g.line_no = l.greeting_line AND g.addressee IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.file_id, l.greeting_line ORDER BY l.line_no) = 1
"""
