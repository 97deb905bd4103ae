"""Keyed totals over the messages before each topic partition's end marker, regardless of arrival order.

A parallel source can deliver a marker after messages with a higher `seq`. Each message's contribution
is therefore recorded in a journal, and when a partition's end offset decreases, the messages between the
new and old end offsets are retracted from the totals. Other batches never reread earlier contributions.
"""

import logging
import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_sum, when
from pyspark.sql.types import StructType

from tallyhall.operators.columns import compute_once
from tallyhall.operators.end_markers import (
    topic_partition_key,
    is_past_end,
    get_topic_names,
    with_partition,
)
from tallyhall.sources.stores import LOAD_COLUMN, AppendTable, UpsertTable
from tallyhall.streaming.runner import run_stream

logger = logging.getLogger(__name__)

COUNTED = "counted"
REJECTED = "rejected"
MARKER = "marker"


def to_journal_entries(
    messages: DataFrame,
    is_marker: Column,
    is_counted: Column,
    reject_reason: Column,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Build `Ledger` entries for end markers, counted messages and rejected messages, dropping all others.

    Measures must keep their type when summed, as 64-bit integers and 38-digit decimals do.
    """
    outcome = (
        when(is_marker, MARKER)
        .when(is_counted, COUNTED)
        .when(reject_reason.isNotNull(), REJECTED)
    )
    is_rejected = col("outcome") == REJECTED
    amounts = {"messages": lit(1).cast("long"), **measures}
    return (
        compute_once(with_partition(messages), outcome=outcome)
        .filter(col("outcome").isNotNull())
        .select(
            "topic",
            "partition",
            "seq",
            "outcome",
            when(is_rejected, reject_reason).alias("reason"),
            when(is_rejected, col("payload")).alias("payload"),
            struct(*keys).alias("key"),
            struct(*[value.alias(name) for name, value in amounts.items()]).alias(
                "amounts"
            ),
        )
    )


class Ledger:
    """Maintains a journal and running totals in a job's folder from a stream built by `to_journal_entries`."""

    def __init__(self, entries: DataFrame, folder: str) -> None:
        spark = entries.sparkSession
        self._stream = entries
        self._folder = folder
        self._keys = entries.select("key.*").columns
        self._measures = entries.select("amounts.*").columns
        self._journal = AppendTable(
            spark, f"{folder}/journal", entries.schema, "outcome"
        )
        self._totals = UpsertTable(
            spark, f"{folder}/totals", _flatten_entries(entries).schema, self._add_up
        )

    def run(
        self,
        topics: Sequence[str],
        every: str | None = None,
        when_ended: Callable[[dict[str, int]], None] | None = None,
    ) -> None:
        """Process the stream until the input is exhausted or, with `every`, until each topic has an end marker.

        Once all topics have ended, `when_ended` is called with the end offsets after every batch.
        """
        stop_event = threading.Event()

        def notify_if_ended(end_offsets: dict[str, int]) -> None:
            if set(topics) <= get_topic_names(end_offsets):
                if when_ended:
                    when_ended(end_offsets)
                stop_event.set()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            notify_if_ended(self.record(batch_df, batch_id))

        if every:
            notify_if_ended(self.ends())
        run_stream(self._stream, self._folder, process_batch, every, stop_event)

    def record(self, entries: DataFrame, batch_id: int) -> dict[str, int]:
        """Append a batch to the journal, upsert the affected totals, and return the current end offsets."""
        self._journal.append(batch_id, entries)
        end_offsets, previous_end_offsets = self._ends(batch_id)
        deltas = _flatten_entries(
            self._journal.read([COUNTED], batch_id).filter(~is_past_end(end_offsets))
        )
        if batch_id > 0 and end_offsets != previous_end_offsets:
            logger.info(
                "%s: batch %d moves the ends from %s to %s",
                self._folder,
                batch_id,
                previous_end_offsets,
                end_offsets,
            )
            should_retract = (
                (col(LOAD_COLUMN) != str(batch_id))
                & is_past_end(end_offsets)
                & ~is_past_end(previous_end_offsets)
            )
            negated = {name: -col(name) for name in self._measures}
            deltas = deltas.unionByName(
                _flatten_entries(
                    self.entries(COUNTED).filter(should_retract)
                ).withColumns(negated)
            )
        self._totals.upsert(batch_id, deltas)
        return end_offsets

    def totals(self) -> DataFrame:
        """Return the `messages` count and measures for each key with a message before the end marker."""
        return self._totals.read().filter(col("messages") > 0)

    def ends(self) -> dict[str, int]:
        """Return the end offset (lowest marker `seq`) of each topic partition that has an end marker."""
        return self._ends()[0]

    def entries(self, *outcomes: str) -> DataFrame:
        """Return the journal entries with the given outcomes, including those past the end marker."""
        return self._journal.read(outcomes)

    def _ends(
        self, batch_id: int | None = None
    ) -> tuple[dict[str, int], dict[str, int]]:
        """Return the current end offsets and the end offsets excluding the given batch."""
        previous_end = F.min(when(col(LOAD_COLUMN) != str(batch_id), col("seq")))
        rows = (
            self.entries(MARKER)
            .groupBy(topic_partition_key())
            .agg(F.min("seq"), previous_end)
            .collect()
        )
        return {name: end for name, end, _ in rows}, {
            name: end for name, _, end in rows if end is not None
        }

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(
            *[try_sum(name).alias(name) for name in self._measures]
        )


def _flatten_entries(entries: DataFrame) -> DataFrame:
    return entries.select("key.*", "amounts.*")


def read_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages quarantined by the job in `folder`, with their topic partition, reason and raw payload."""
    schema = "topic string, partition int, seq bigint, reason string, payload binary, outcome string"
    rejected_df = AppendTable(
        spark, f"{folder}/journal", StructType.fromDDL(schema), "outcome"
    ).read([REJECTED])
    return rejected_df.select(
        topic_partition_key().alias("lane"), "seq", "reason", "payload"
    )
