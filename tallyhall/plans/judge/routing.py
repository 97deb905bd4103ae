"""Route log lines to topics by event kind, and decode stored topic messages."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from tallyhall.functions.scoring import lookup
from tallyhall.functions.text import first_token, starts_with_end_marker, strip
from tallyhall.operators.columns import compute_once
from tallyhall.operators.end_markers import truncate_at_end_markers
from tallyhall.plans.judge.events import COMPETITION, KINDS, PROBLEM, SOLUTION
from tallyhall.sources.topics import validate_topic_names, decode_messages


class JudgeTopics(NamedTuple):
    """The topic name for each event kind."""

    problem: str = PROBLEM
    competition: str = COMPETITION
    solution: str = SOLUTION


def route_log(log: DataFrame, topics: JudgeTopics = JudgeTopics()) -> DataFrame:
    """Convert the non-blank lines of a batch or streaming log to stripped, UTF-8 encoded topic messages.

    Lines of a known kind are routed to that kind's topic without validation. Other lines fan out to all
    three topics, so the end marker reaches every consumer. Routing continues after the marker.
    """
    validate_topic_names(topics)
    line = col("line")
    lines = compute_once(log, message=strip(line), kind=first_token(line))
    topics_by_kind = {kind: lit([topic]) for kind, topic in zip(KINDS, topics)}
    return lines.filter(col("message") != "").select(
        "seq",
        explode(lookup(col("kind"), topics_by_kind, lit(list(topics)))).alias("topic"),
        col("logged_at").alias("sent_at"),
        col("message").cast("binary").alias("payload"),
    )


def extract_message_texts(messages: DataFrame) -> DataFrame:
    """Return `topic`, `seq` and the stripped `message` text for each decodable, non-blank message."""
    decoded = compute_once(decode_messages(messages), message=strip(col("line")))
    return decoded.filter(col("message") != "").select("topic", "seq", "message")


def cut_at_end_marker(messages: DataFrame) -> DataFrame:
    """Return each topic's decoded messages before the first one that starts with the end marker."""
    return extract_message_texts(
        truncate_at_end_markers(
            decode_messages(messages), starts_with_end_marker(col("line"))
        )
    )
