"""Streaming tables of behavior events and referrals, built from cumulative year-to-date exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import to_iso_date
from rollcall.functions.numbers import to_integer
from rollcall.functions.text import matches_any_word
from rollcall.operators.columns import with_columns_evaluated_once
from rollcall.operators.fields import copy_text_columns
from rollcall.operators.lookups import semi_join, lookup
from rollcall.sinks.partitions import BY_SCHOOL_AND_MONTH
from rollcall.sinks.store import ROWS, Store
from rollcall.streaming.deliveries import StreamingTable, append_and_refresh_summary

EVENTS = "events"
EVENT_TEXT_COLUMNS = ("event_group", "event_type", "class_title", "teacher_name")
EVENT_KEY = ("school_id", "date", "id", *EVENT_TEXT_COLUMNS)
DAILY_COUNT_KEY = ("school_id", "date", "event_group")
REFERRAL_KEY = ("school_id", "date", "id", "type", "teacher")


def merge_event_counts(store: Store, rows: DataFrame) -> None:
    """Update the distinct event and student counts per school, date and event group.

    Events have no ID of their own, so they are deduplicated by value. Only days with new events are recomputed.
    """
    events = (
        copy_text_columns(
            _parse_key_columns(rows, "event_date"),
            {name: name for name in EVENT_TEXT_COLUMNS},
        )
        .select(*EVENT_KEY)
        .distinct()
    )
    new_events_df = (
        lookup(events, store.read(EVENTS, near=events), EVENT_KEY, "anti")
        if store.has(EVENTS)
        else events
    )
    append_and_refresh_summary(
        store, EVENTS, new_events_df, DAILY_COUNT_KEY, _daily_counts
    )


def _daily_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(*DAILY_COUNT_KEY).agg(
        F.count("*").alias("events"), F.count_distinct("id").alias("students")
    )


def merge_referrals(store: Store, rows: DataFrame) -> None:
    """Upsert each referral's first and last export dates, first export date as resolved, and open status."""
    is_resolved = matches_any_word(F.col("is_resolved"), "yes")
    run_date = F.col("run_date")
    parsed_df = copy_text_columns(
        _parse_key_columns(rows, "referral_date"),
        {"type": "referral_name", "teacher": "teacher_that_created"},
    )
    observations_df = parsed_df.select(
        *REFERRAL_KEY,
        run_date.alias("first_seen"),
        run_date.alias("last_seen"),
        F.when(is_resolved, run_date).alias("resolved_seen"),
        (~is_resolved).alias("is_open"),
    )
    if store.has(ROWS):
        observations_df = observations_df.unionByName(
            semi_join(store.read(near=observations_df), observations_df, REFERRAL_KEY)
        )
    last_resolved = F.max(F.when(~F.col("is_open"), F.col("last_seen")))
    referrals_df = observations_df.groupBy(*REFERRAL_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("resolved_seen").alias("resolved_seen"),
        (~last_resolved.eqNullSafe(F.max("last_seen"))).alias("is_open"),
    )
    store.upsert(ROWS, referrals_df, REFERRAL_KEY, BY_SCHOOL_AND_MONTH)


def _parse_key_columns(rows: DataFrame, date_column: str) -> DataFrame:
    parsed_columns = {
        "date": to_iso_date(F.col(date_column)),
        "id": to_integer(F.col("student_id")),
    }
    return with_columns_evaluated_once(rows, parsed_columns).dropna(
        subset=list(parsed_columns)
    )


DAILY_EVENT_COUNTS = StreamingTable("daily_event_counts", merge_event_counts)
REFERRAL_HISTORY = StreamingTable("referral_history", merge_referrals)
