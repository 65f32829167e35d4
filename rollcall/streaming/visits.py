"""Sessionize each student's card reader swipes into visits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import seconds_since_midnight
from rollcall.sinks.store import Store
from rollcall.streaming.deliveries import StreamingTable, append_and_refresh_summary

SWIPES = "swipes"
STUDENT_DAY_KEY = ("school_id", "id", "date")
SESSION_GAP_SECONDS = 300


def visits(swipes: DataFrame) -> DataFrame:
    """Sessionize dated swipes into visits, starting a new visit after a gap of more than five minutes.

    Swipes are deduplicated by time, so a window partition holds at most one row per second of the day.
    """
    student_day_window = Window.partitionBy(*STUDENT_DAY_KEY).orderBy("time")
    second_of_day = seconds_since_midnight(F.col("time"))
    is_same_visit = (
        second_of_day - F.lag(second_of_day).over(student_day_window)
        <= SESSION_GAP_SECONDS
    )
    return (
        swipes.select(*STUDENT_DAY_KEY, "time")
        .distinct()
        .withColumn("start", F.when(is_same_visit, None).otherwise(F.col("time")))
        .withColumn("first_time", F.max("start").over(student_day_window))
        .groupBy(*STUDENT_DAY_KEY, "first_time")
        .agg(F.max("time").alias("last_time"), F.count("*").alias("swipes"))
    )


def merge_swipes(store: Store, swipes: DataFrame) -> None:
    """Append a micro-batch of cleaned swipes and recompute visits for the affected students and days.

    This allows a late-arriving swipe to merge two existing visits.
    """
    append_and_refresh_summary(
        store,
        SWIPES,
        swipes.dropna(subset=["date"]).select(*STUDENT_DAY_KEY, "time"),
        STUDENT_DAY_KEY,
        visits,
    )


SWIPE_VISITS = StreamingTable("swipe_visits", merge_swipes)
