"""Route social log lines to three topics as JSON messages, and decode those messages."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    explode,
    from_json,
    get,
    lit,
    size,
    when,
)

from tallyhall.functions.scoring import lookup
from tallyhall.functions.text import END_MARKER, ascii_json, clip_ends, decode_utf8
from tallyhall.operators.columns import compute_once
from tallyhall.operators.end_markers import truncate_at_end_markers
from tallyhall.plans.social.events import COMMENT, FIELDS, LIKE, with_fields
from tallyhall.sources.topics import TopicStore, validate_topic_names

# JSON sentinel message that marks the end of a topic.
STOP_MARKER = '"stop"'


class SocialTopics(NamedTuple):
    """Topic names for comments, likes and all log lines."""

    comments: str = "comments"
    likes: str = "likes"
    everything: str = "all"


def route(log: DataFrame, topics: SocialTopics = SocialTopics()) -> DataFrame:
    """Convert each line of a batch or streaming log into topic messages, encoded as JSON arrays of fields.

    Every line goes to `everything` with all its fields. Comments and likes also go to their own topic, without
    kind and actor. A comment's last field is first stripped of its two outer characters, assumed to be quotes.
    An end marker becomes a stop marker on every topic; the caller must filter out the lines after it.
    """
    validate_topic_names(topics)
    fields, topic = col("fields"), col("topic")
    kind = get(fields, 0)
    unquoted_fields = concat(
        F.slice(fields, 1, size(fields) - 1), array(clip_ends(element_at(fields, -1)))
    )
    topics_by_kind = {
        COMMENT: [topics.comments],
        LIKE: [topics.likes],
        END_MARKER: [topics.comments, topics.likes],
    }
    destinations = lookup(
        kind,
        {
            kind_name: lit([*kind_topics, topics.everything])
            for kind_name, kind_topics in topics_by_kind.items()
        },
        lit([topics.everything]),
    )
    payload_fields = when(topic == topics.everything, col("reshaped")).otherwise(
        F.slice("reshaped", 3, len(FIELDS))
    )
    return (
        with_fields(log)
        .withColumn(
            "reshaped", when(kind == COMMENT, unquoted_fields).otherwise(fields)
        )
        .withColumn("topic", explode(destinations))
        .select(
            "seq",
            "topic",
            col("logged_at").alias("sent_at"),
            when(kind == END_MARKER, STOP_MARKER)
            .otherwise(ascii_json(payload_fields))
            .cast("binary")
            .alias("payload"),
        )
    )


def is_stop_marker() -> Column:
    """Return a predicate that is true for messages whose payload is the stop marker."""
    return col("payload") == lit(STOP_MARKER.encode())


def with_decoded_fields(messages: DataFrame) -> DataFrame:
    """Add the decoded text as `message` and the parsed array as `fields` (null for stop markers and malformed messages)."""
    decoded = messages.withColumn("message", decode_utf8(col("payload")))
    return compute_once(decoded, fields=from_json("message", "array<string>"))


def read_topics(store: TopicStore, topics: SocialTopics = SocialTopics()) -> DataFrame:
    """Read and decode each topic's messages, up to and including its first stop marker."""
    messages = truncate_at_end_markers(
        store.read(topics), is_stop_marker(), keep_marker=True
    )
    return with_decoded_fields(messages).select("topic", "seq", "fields", "message")
