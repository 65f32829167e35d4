"""Extract balances incrementally from a stream of statement file lines."""

from pyspark.sql import DataFrame

from rollcall.loads.balances import extract_amounts_due, extract_statement_lines
from rollcall.operators.batches import build_date_range_filter
from rollcall.operators.lookups import semi_join
from rollcall.operators.ranking import last_row_per_group
from rollcall.schemas import parse_schema
from rollcall.session import run_concurrently
from rollcall.sinks.quarantine import quarantine_rejected
from rollcall.sinks.store import ROWS, Store
from rollcall.streaming.deliveries import StreamingTable

LAST_IDS = "last_ids"
BALANCE_SCHEMA = parse_schema(
    "school_id bigint, file_id bigint, line_no bigint, run_date date, id bigint, balance double"
)


def merge_statement_lines(store: Store, lines: DataFrame) -> None:
    """Append a micro-batch's amounts due to the balance history.

    A file's micro-batches must arrive in line order. The last ID of each file is stored and carried
    into the next micro-batch as an extra line, so a statement can be split at any line.
    """
    statements_df = extract_statement_lines(lines)
    last_ids_df = last_row_per_group(
        statements_df.dropna(subset=["id_text"]),
        ["file_id", "run_date"],
        ["line_no"],
        ["id_text"],
    )
    if (
        store.has(LAST_IDS)
        and (run_date_filter := build_date_range_filter(lines, "run_date")) is not None
    ):
        previous_ids_df = semi_join(
            store.read(LAST_IDS).filter(run_date_filter), lines, ["file_id"]
        )
        statements_df = statements_df.unionByName(
            previous_ids_df, allowMissingColumns=True
        )

    run_concurrently(
        store.spark,
        lambda: store.append(
            ROWS,
            quarantine_rejected(
                store, extract_amounts_due(statements_df), BALANCE_SCHEMA
            ),
        ),
        lambda: store.append(LAST_IDS, last_ids_df),
    )


BALANCE_HISTORY = StreamingTable("balance_history", merge_statement_lines)
