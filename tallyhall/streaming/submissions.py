"""Streaming views of the contest site's log. Late events are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_interval,
    min_by,
    pmod,
    session_window,
    unix_micros,
    window,
)

from tallyhall.functions.calendar import MICROS_PER_MINUTE, MICROS_PER_SECOND
from tallyhall.plans.judge.events import (
    STATISTICS_RULE,
    SUBMISSIONS_RULE,
    parse_valid_events,
    parse_passed_submissions,
    is_pass,
)
from tallyhall.streaming.runner import upsert_stream


def hourly_verdicts(log: DataFrame, folder: str, every: str | None = None) -> DataFrame:
    """Count submissions per UTC hour, kind and status. Late events update their event-time window.

    There is no watermark, so windows never close. State still stays small, at a few rows per hour.
    """
    key_cols = ["hour_start", "kind", "status"]
    counts = (
        parse_valid_events(log.filter(col("logged_at").isNotNull()), SUBMISSIONS_RULE)
        .groupBy(window("logged_at", "1 hour"), "kind", "status")
        .agg(count("*").alias("submissions"))
        .withColumn("hour_start", col("window.start"))
    )

    def get_latest_counts(df: DataFrame) -> DataFrame:
        """Return the maximum count per key, which is also the latest because counts never decrease."""
        return df.groupBy(*key_cols).agg(F.max("submissions").alias("submissions"))

    return upsert_stream(
        counts.select(*key_cols, "submissions"), folder, get_latest_counts, every
    )


def practice_sessions(
    log: DataFrame, folder: str, gap_minutes: int = 30, every: str | None = None
) -> DataFrame:
    """Sessionize each user's practice submissions, splitting on gaps longer than `gap_minutes`.

    Each event starts as its own session, and the upsert merges sessions that are within the gap.
    A late event can therefore bridge two existing sessions without any streaming state.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    start_micros = unix_micros("started_at")
    end_micros = unix_micros("ended_at")
    session_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("submissions").alias("submissions"),
        F.sum("passed").alias("passed"),
    ]

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        """Merge each user's sessions that overlap or are within the gap of each other.

        Sessions starting in the same gap-sized time bucket always merge, so they are pre-aggregated
        map-side. Even for a hot user, this bounds the task's input by the number of time buckets.
        """
        bucketed_sessions = sessions.groupBy(
            "user_id", start_micros - pmod(start_micros, lit(gap_micros))
        ).agg(*session_aggs)
        window_duration = make_interval(
            secs=(end_micros - start_micros + gap_micros).cast("decimal(18,0)")
            / MICROS_PER_SECOND
        )
        return bucketed_sessions.groupBy(
            "user_id", session_window("started_at", window_duration)
        ).agg(*session_aggs)

    initial_sessions = parse_valid_events(
        log.filter(col("logged_at").isNotNull()), STATISTICS_RULE
    ).select(
        "user_id",
        col("logged_at").alias("started_at"),
        col("logged_at").alias("ended_at"),
        lit(1).cast("long").alias("submissions"),
        is_pass().cast("long").alias("passed"),
    )
    return upsert_stream(initial_sessions, folder, merge_sessions, every)


def first_solves(log: DataFrame, folder: str, every: str | None = None) -> DataFrame:
    """Return the first passing practice submission (lowest `seq`) for each user and problem."""
    key_cols = ["user_id", "problem_id"]
    value_cols = ["seq", "logged_at", "language"]

    def get_earliest_submissions(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *[min_by(name, "seq").alias(name) for name in value_cols]
        )

    return upsert_stream(
        parse_passed_submissions(log, STATISTICS_RULE).select(*key_cols, *value_cols),
        folder,
        get_earliest_submissions,
        every,
    )
