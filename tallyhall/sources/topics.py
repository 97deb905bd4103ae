"""Topics of unkeyed messages, backed by folders or Kafka.

Both backends represent a message as a row of `topic`, `seq`, `sent_at` and `payload`, so routers and
consumers are transport-agnostic.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyhall.functions.text import decode_utf8
from tallyhall.sources.schemas import MESSAGES_SCHEMA
from tallyhall.sources.stores import LOAD_COLUMN, AppendTable
from tallyhall.sources.tables import replace_table

_TOPIC_NAME_PATTERN = re.compile(r"[A-Za-z0-9._-]+")


class TopicStore(Protocol):
    """Interface for publishing to and reading from topics."""

    def publish(self, load: str, messages: DataFrame) -> None:
        """Send each message to its topic. `load` identifies the batch and is stable across retries."""

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Read the current contents of the topics as a batch."""

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        """Read the topics as a single stream, starting from the earliest message."""


def validate_topic_names(topics: Sequence[str]) -> None:
    """Reject duplicate names, and names that are invalid in Kafka or would need escaping in a path."""
    if len(set(topics)) < len(topics):
        raise ValueError(f"topic names must differ: {', '.join(topics)}")
    for topic in topics:
        if not _TOPIC_NAME_PATTERN.fullmatch(topic):
            raise ValueError(
                f"topic {topic!r} may only hold ASCII letters, digits, '.', '_' and '-'"
            )


def decode_messages(
    messages: DataFrame, topics: Sequence[str] | None = None
) -> DataFrame:
    """Decode each payload as UTF-8 into `line` (null if undecodable), optionally filtering by topic."""
    filtered_df = (
        messages if topics is None else messages.filter(col("topic").isin(*topics))
    )
    return filtered_df.withColumn("line", decode_utf8(col("payload")))


@dataclass(frozen=True)
class FolderTopics:
    """A topic store with one folder of Parquet files per topic. Publishing a batch is idempotent."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def publish(self, load: str, messages: DataFrame) -> None:
        self._table.append(load, messages)

    def replace(self, messages: DataFrame) -> None:
        """Overwrite all topics with the given messages, as in a backfill."""
        replace_table(
            messages.withColumn(LOAD_COLUMN, lit("backfill")),
            self.path,
            ["topic", LOAD_COLUMN],
        )

    def read(self, topics: Sequence[str]) -> DataFrame:
        validate_topic_names(topics)
        return self._table.read(topics).select(*MESSAGES_SCHEMA.names)

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        validate_topic_names(topics)
        return self._table.follow(topics, self.files_per_batch).select(
            *MESSAGES_SCHEMA.names
        )

    @property
    def _table(self) -> AppendTable:
        return AppendTable(self.spark, self.path, MESSAGES_SCHEMA, "topic")


@dataclass(frozen=True)
class KafkaTopicStore:
    """A topic store backed by a Kafka cluster. The session needs the `spark-sql-kafka-0-10` package.

    Spark's Kafka sink is at-least-once, so a batch retried after a failure is redelivered with the
    same `seq` values. `options` are passed to the connector, for example `maxOffsetsPerTrigger`.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, load: str, messages: DataFrame) -> None:
        to_kafka_records(messages).write.save(
            format="kafka", mode="append", **self._connection
        )

    def read(self, topics: Sequence[str]) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self._subscription(topics))
        )

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self._subscription(topics))
        )

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self, topics: Sequence[str]) -> dict[str, str]:
        validate_topic_names(topics)
        source_options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return source_options | self._connection


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records. Parallel writes are unordered, so headers carry `seq` and send time."""
    header_values = {"seq": col("seq"), "sent_micros": unix_micros("sent_at")}
    headers = [
        struct(
            lit(key).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for key, value in header_values.items()
    ]
    return messages.select(
        "topic", col("payload").alias("value"), array(*headers).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with a `partition` column. `headers` and `timestamp` are optional.

    Our `seq` header orders a whole topic, so `partition` is null when it is present. Otherwise `seq` is the
    Kafka offset, which orders and identifies a record only within its partition.
    """

    def get_header(key: str) -> Column:
        if "headers" not in records.columns:
            return lit(None).cast("long")
        entry = get(F.filter("headers", lambda header: header["key"] == key), 0)
        return entry["value"].cast("string").try_cast("long")

    is_external = get_header("seq").isNull()
    kafka_timestamp = col("timestamp") if "timestamp" in records.columns else lit(None)
    return records.select(
        coalesce(get_header("seq"), col("offset")).alias("seq"),
        "topic",
        when(is_external, kafka_timestamp)
        .otherwise(timestamp_micros(get_header("sent_micros")))
        .alias("sent_at"),
        col("value").alias("payload"),
        when(is_external, col("partition")).alias("partition"),
    )
