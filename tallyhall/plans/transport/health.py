"""Delivery health metrics for logs and topics: late, duplicate, undecodable and misrouted records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_micros, when

from tallyhall.functions.calendar import MICROS_PER_MINUTE, utc_date
from tallyhall.functions.scoring import lookup
from tallyhall.functions.text import first_token, payload_fault
from tallyhall.operators.ordered import split_into_blocks, running_max
from tallyhall.plans.judge.events import KINDS
from tallyhall.plans.judge.routing import JudgeTopics
from tallyhall.sources.topics import decode_messages


def compute_daily_lateness(
    logs: Mapping[str, DataFrame], late_after_minutes: int = 10
) -> DataFrame:
    """Compute the timestamped line count, late line count and maximum lateness per log and UTC date.

    A line's lateness is how far its timestamp lags the running maximum timestamp in `seq` order. It
    indicates the watermark delay a streaming job would need before closing a window.
    """
    tagged_logs = [
        log.select(lit(name).alias("log_name"), "seq", "logged_at")
        for name, log in logs.items()
    ]
    timestamped_lines = reduce(DataFrame.unionByName, tagged_logs).filter(
        col("logged_at").isNotNull()
    )
    scanned = split_into_blocks(timestamped_lines, ["log_name"], "seq").scan(
        latest=running_max(col("logged_at"))
    )
    late_micros = unix_micros("latest") - unix_micros("logged_at")
    return scanned.rows.groupBy(
        "log_name", utc_date(col("logged_at")).alias("log_date")
    ).agg(
        count("*").alias("line_count"),
        count_if(late_micros > late_after_minutes * MICROS_PER_MINUTE).alias(
            "late_count"
        ),
        F.max(late_micros).alias("max_late_micros"),
    )


def audit_delivery(
    messages: DataFrame, topics: JudgeTopics = JudgeTopics()
) -> DataFrame:
    """Count distinct messages, redeliveries, and undecodable or misrouted messages per topic.

    Consumers do not deduplicate redeliveries and may ignore misrouted lines, so these
    metrics indicate the possible error in their totals.
    """
    expected_topic = lookup(first_token(col("line")), dict(zip(KINDS, topics)))
    fault = coalesce(
        payload_fault(col("payload")), when(expected_topic != col("topic"), "misrouted")
    )

    def count_faults(fault_type: str) -> Column:
        return count_if(col("flaw") == fault_type).alias(fault_type)

    return (
        decode_messages(messages)
        .groupBy("topic", "seq", fault.alias("flaw"))
        .agg(count("*").alias("deliveries"))
        .groupBy("topic")
        .agg(
            count("*").alias("messages"),
            F.sum(col("deliveries") - 1).alias("redeliveries"),
            *map(count_faults, ["null_payload", "bad_utf8", "misrouted"]),
        )
    )
