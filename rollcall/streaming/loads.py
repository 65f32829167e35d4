"""Run loads as streaming queries. The load modes make the result independent of micro-batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.loads.base import FED_BY_STREAM, FILES_TABLE, Load
from rollcall.session import run_concurrently, materialize
from rollcall.sinks.quarantine import QUARANTINE
from rollcall.sinks.store import Store
from rollcall.sources.drop_folder import (
    parse_micro_batch,
    is_skipped_by_file_source,
    has_valid_path,
    list_files,
    reject_invalid_paths,
    new_files,
    read_lines,
    stream_lines,
)
from rollcall.sources.row_reports import RowReports
from rollcall.streaming.deliveries import follow
from rollcall.workspace import Workspace

# Tracks files that were ingested directly because the streaming file source skips them.
UNDELIVERED = "undelivered"


def start_row_stream(
    load: Load,
    stream_df: DataFrame,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates a row report's table from a stream of its raw rows.

    An export batch may span micro-batches and arrive out of order; the result matches a single load
    of all rows. From then on, the stream is the table's only source.
    """
    _require_row_report(load)
    target_store = workspace.store(load.name)
    if target_store.has(FILES_TABLE) and not target_store.notes.get(FED_BY_STREAM):
        raise ValueError(
            f"{load.name} is loaded file by file; a stream of its rows would load them again."
        )

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        store.notes[FED_BY_STREAM] = True
        load.stage(workspace, store, batch_df)

    return follow(stream_df, target_store.path, merge_batch, trigger_interval)


def start_drop_folder_stream(
    load: Load, drop_dir: str, workspace: Workspace, trigger_interval: str | None = None
) -> StreamingQuery:
    """Clean, load and archive each new CSV file of a row report in a drop folder exactly once.

    Columns are resolved from each file's header. Files that are empty, lack a column or are outside a
    school and run date folder are quarantined. Files already loaded through intake are skipped.
    The streaming file source ignores empty and hidden files, so they are listed separately at startup
    and, if a trigger interval is set, on every micro-batch.
    """
    _require_row_report(load)
    (report_type,) = load.reports
    is_report_file = F.concat(F.lit("/"), "path").contains(f"/{report_type}/")

    def stage_files(store: Store, files_df: DataFrame, lines_df: DataFrame) -> None:
        parser = RowReports(
            files_df.filter(has_valid_path()),
            lines_df.filter(has_valid_path()),
            [report_type],
        )
        raw_df, _ = run_concurrently(
            store.spark,
            lambda: materialize(parser.rows(report_type)),
            lambda: store.append(
                QUARANTINE,
                parser.problems().union(
                    reject_invalid_paths(files_df.filter(is_report_file))
                ),
            ),
        )
        load.stage_new_files(workspace, store, raw_df)

    def stage_skipped_files(store: Store) -> bool:
        files_df = new_files(
            list_files(store.spark, drop_dir).filter(
                is_report_file & is_skipped_by_file_source()
            ),
            store,
            UNDELIVERED,
        )
        if files_df is not None:
            stage_files(store, files_df, read_lines(files_df, drop_dir))
            store.append(UNDELIVERED, files_df.select("path"))
        return files_df is not None

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        stage_files(store, *parse_micro_batch(batch_df, drop_dir))
        if trigger_interval:
            stage_skipped_files(store)

    target_store = workspace.store(load.name)
    if stage_skipped_files(target_store):
        target_store.commit()
    lines_df = stream_lines(workspace.spark, drop_dir).filter(
        F.col("uri").contains(f"/{report_type}/")
    )
    return follow(lines_df, target_store.path, merge_batch, trigger_interval)


def _require_row_report(load: Load) -> None:
    if not load.columns:
        raise ValueError(
            f"{load.name} reads whole files of text; take those in first and run it as a batch."
        )
