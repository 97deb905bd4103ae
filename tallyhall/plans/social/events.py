"""Parsing for the social log, whose line format is `kind actor owner post_id payload`.

A post is keyed by owner and post ID. The payload is a comment's quoted text or a share's recipients.
All fields are case-sensitive, and lines are not deduplicated.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, get, size, when

from tallyhall.functions.text import END_MARKER, split_fields, tokens
from tallyhall.operators.columns import compute_once
from tallyhall.sources.tables import replace_table

# Event kinds that count as engagement.
LIKE, COMMENT, SHARE = KINDS = ("like", "comment", "share")

FIELDS = ("kind", "actor", "owner", "post_id", "payload")
POST_KEY = ("owner", "post_id")


def with_fields(log: DataFrame) -> DataFrame:
    """Drop blank lines and add a `fields` array of up to four tokens followed by the unsplit remainder."""
    return compute_once(log, fields=split_fields(col("line"), len(FIELDS))).filter(
        size("fields") > 0
    )


def parse_lines(log: DataFrame) -> DataFrame:
    """Parse lines of any kind into columns, skipping blank lines and end markers. Missing fields are null."""
    field_columns = [
        get("fields", position).alias(name) for position, name in enumerate(FIELDS)
    ]
    return (
        with_fields(log)
        .select("seq", "logged_at", *field_columns)
        .filter(col("kind") != END_MARKER)
    )


def ingest_log(log: DataFrame, path: str) -> DataFrame:
    """Store the typed lines in place of an earlier run's, and return the stored table."""
    return replace_table(parse_lines(log), path)


def parse_events(log: DataFrame, *kinds: str) -> DataFrame:
    """Parse events of the given kinds (by default likes, comments and shares), dropping those without a post ID."""
    if kinds:
        log = log.filter(
            reduce(operator.or_, [col("line").contains(kind) for kind in kinds])
        )
    return parse_lines(log).filter(
        col("kind").isin(*(kinds or KINDS)) & col("post_id").isNotNull()
    )


def extract_recipients(payload: Column | None = None) -> Column:
    """Split a share's payload (default: the `payload` column) into handles, keeping duplicates; empty for other kinds."""
    payload = col("payload") if payload is None else payload
    return when(
        (col("kind") == SHARE) & payload.isNotNull(), tokens(payload)
    ).otherwise(array())


def count_engagements(log: DataFrame) -> DataFrame:
    """Count events per actor and post owner as `event_count`, excluding events on the actor's own posts."""
    non_self_events = parse_events(log).filter(col("actor") != col("owner"))
    return non_self_events.groupBy("actor", "owner").agg(
        count("*").alias("event_count")
    )
