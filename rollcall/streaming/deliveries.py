"""Merge each micro-batch of a stream into a store exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators.lookups import semi_join
from rollcall.sinks.partitions import BY_SCHOOL_AND_MONTH
from rollcall.sinks.store import ROWS, Store
from rollcall.workspace import Workspace

LAST_MICRO_BATCH_ID = "last_delivery"

type Merge = Callable[[Store, DataFrame], None]


def merge_idempotently(
    store: Store, batch_df: DataFrame, batch_id: int, merge: Merge
) -> None:
    """Merge a micro-batch and commit it with its batch ID, unless that ID is already committed.

    Spark replays a micro-batch if the query stops between this commit and Spark's own checkpoint.
    """
    last_batch_id = store.notes.get(LAST_MICRO_BATCH_ID, -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"The checkpoint at {store.path} is behind its tables: delivery {batch_id} after {last_batch_id}."
        )
    if batch_id > last_batch_id:
        merge(store, batch_df)
        store.notes[LAST_MICRO_BATCH_ID] = batch_id
        store.commit()


def append_and_refresh_summary(
    store: Store,
    detail_table: str,
    df: DataFrame,
    key_columns: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> None:
    """Append dated rows to a detail table and recompute the main table's summary for the affected keys.

    The key must include ``school_id`` and ``date``, because the read of stored rows is pruned using the new rows.
    """
    written = store.write(df, BY_SCHOOL_AND_MONTH)
    store.append(detail_table, written)
    affected_df = (
        semi_join(
            store.read(detail_table, near=written.rows), written.rows, key_columns
        )
        if store.has(ROWS)
        else written.rows
    )
    store.upsert(ROWS, summarize(affected_df), key_columns, BY_SCHOOL_AND_MONTH)


def follow(
    stream_df: DataFrame,
    store_path: str,
    merge: Merge,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges a stream into the store at ``store_path``, which also holds the checkpoint.

    Args:
        merge: Stages the changes for one micro-batch without committing them.
        trigger_interval: The processing-time trigger interval, such as ``"5 minutes"``. If omitted,
            the query processes all available input and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_idempotently(
            Store(batch_df.sparkSession, store_path), batch_df, batch_id, merge
        )

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store_path}/_checkpoint"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


@dataclass(frozen=True)
class StreamingTable:
    """A warehouse table and the function that merges each micro-batch into it."""

    name: str
    merge: Merge

    def follow(
        self,
        stream_df: DataFrame,
        workspace: Workspace,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query that updates this table; see :func:`follow`."""
        return follow(
            stream_df, workspace.store(self.name).path, self.merge, trigger_interval
        )

    def read(self, workspace: Workspace) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return workspace.store(self.name).read()
