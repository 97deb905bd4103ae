"""Topic maintenance jobs: end-of-stream detection and message archiving."""

import json
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhall import files
from tallyhall.functions.calendar import utc_date
from tallyhall.functions.text import payload_fault, starts_with_end_marker
from tallyhall.operators.end_markers import (
    topic_partition_key,
    is_past_end,
    get_topic_names,
    with_partition,
)
from tallyhall.plans.judge.routing import JudgeTopics
from tallyhall.sources.stores import LOAD_COLUMN, AppendTable
from tallyhall.sources.topics import decode_messages
from tallyhall.streaming.ledger import COUNTED, MARKER, Ledger, to_journal_entries
from tallyhall.streaming.runner import run_stream

COMPLETION_FILE = "complete.json"

_ARCHIVE_SCHEMA = (
    "topic string, partition int, seq bigint, sent_at timestamp, state string, message string, payload binary, "
    "sent_date string"
)


def end_barrier(
    messages: DataFrame,
    folder: str,
    topics: Sequence[str] = JudgeTopics(),
    every: str | None = None,
) -> DataFrame:
    """Return one row per topic with its end `seq`, marker count, and message counts before and after the end.

    The batch in which the last topic ends writes the end positions known so far to `<folder>/complete.json`,
    and a live run then returns. Downstream jobs can wait for this file, which is written once and never modified.
    """
    no_error = lit(None).cast("string")
    is_marker = starts_with_end_marker(col("line"))
    entries = to_journal_entries(
        decode_messages(messages, topics), is_marker, lit(True), no_error, ["topic"], {}
    )
    ledger = Ledger(entries, folder)
    spark = messages.sparkSession

    def write_completion_file(end_seqs: dict[str, int]) -> None:
        with files.staging_folder(spark, folder) as staging_dir:
            files.write_text(
                spark,
                f"{staging_dir}/{COMPLETION_FILE}",
                json.dumps(end_seqs, sort_keys=True),
            )
            files.publish_if_absent(
                spark, f"{staging_dir}/{COMPLETION_FILE}", f"{folder}/{COMPLETION_FILE}"
            )

    ledger.run(topics, every, when_ended=write_completion_file)
    return _get_barrier_status(spark, ledger, topics)


def _get_barrier_status(
    spark: SparkSession, ledger: Ledger, topics: Sequence[str]
) -> DataFrame:
    end_seqs = ledger.ends()
    one = lit(1)
    status_dfs = [
        spark.range(1, numPartitions=1).select(
            explode(lit(list(topics))).alias("topic")
        ),
        ledger.totals().select("topic", col("messages").alias("before_end")),
        ledger.entries(MARKER).select(
            "topic", col("seq").alias("end_seq"), one.alias("markers")
        ),
        ledger.entries(COUNTED, MARKER)
        .filter(is_past_end(end_seqs))
        .select("topic", one.alias("after_end")),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), status_dfs
    )
    return combined_df.groupBy("topic").agg(
        F.min("end_seq").alias("end_seq"),
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("markers", "before_end", "after_end")
        ],
        lit(set(topics) <= get_topic_names(end_seqs)).alias("complete"),
    )


class MessageArchive:
    """Deduplicated archive of the given topics (all topics if None), stored in `<folder>/archive`.

    Undecodable messages keep their raw bytes in `payload`. Batches are deduplicated against the archive
    itself, so no streaming state accumulates. The table is partitioned by send date, which is unchanged
    on redelivery, so each batch is checked only against the keys in its own date partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, topics: Sequence[str] | None
    ) -> None:
        self._topics = topics
        self._table = AppendTable(
            spark, f"{folder}/archive", StructType.fromDDL(_ARCHIVE_SCHEMA), "sent_date"
        )

    def land(self, messages: DataFrame, batch_id: int) -> None:
        """Deduplicate a batch and append the messages that are not already archived."""
        batch_df = with_partition(decode_messages(messages, self._topics)).withColumns(
            {
                "lane": topic_partition_key(),
                "state": coalesce(payload_fault(col("payload")), lit("ok")),
                "message": col("line"),
                "payload": when(col("line").isNull(), col("payload")),
                "sent_date": coalesce(
                    utc_date(col("sent_at")).cast("string"), lit("undated")
                ),
            }
        )
        key_cols = ["lane", "seq"]
        batch_dates, min_seq = batch_df.agg(
            collect_set("sent_date"), F.min("seq")
        ).first()
        existing_keys = (
            self._table.read(batch_dates)
            .filter(col("seq") >= min_seq)
            .select(topic_partition_key().alias("lane"), "seq")
        )
        self._table.append(
            batch_id,
            batch_df.dropDuplicates(key_cols)
            .join(existing_keys, key_cols, "anti")
            .hint("rebalance", "sent_date"),
        )

    def read(self) -> DataFrame:
        """Return all archived messages."""
        return self._table.read().drop("sent_date", LOAD_COLUMN)


def archive_topics(
    messages: DataFrame,
    folder: str,
    topics: Sequence[str] | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write deduplicated messages from `topics` (all if None) to `<folder>/archive` and return the archive."""
    archive = MessageArchive(messages.sparkSession, folder, topics)
    run_stream(messages, folder, archive.land, every)
    return (
        archive.read()
        if "partition" in messages.columns
        else archive.read().drop("partition")
    )
