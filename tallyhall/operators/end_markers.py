"""Truncation of topics at their end markers.

`seq` orders the messages within a topic partition, and each partition ends at its own first marker. A topic
counts as one partition unless its messages have a non-null `partition`, as when ordered only by broker offsets.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    try_element_at,
)

_SEPARATOR = "/"


def with_partition(messages: DataFrame) -> DataFrame:
    """Add a null `partition` column if the column is missing."""
    return (
        messages
        if "partition" in messages.columns
        else messages.withColumn("partition", lit(None).cast("int"))
    )


def topic_partition_key() -> Column:
    """Build a message's topic-partition key, such as `problem` or `problem/2`."""
    return concat_ws(_SEPARATOR, "topic", "partition")


def get_topic_names(topic_partitions: Iterable[str]) -> set[str]:
    """Extract the distinct topic names from topic-partition keys."""
    return {key.partition(_SEPARATOR)[0] for key in topic_partitions}


def is_past_end(end_seqs: Mapping[str, int]) -> Column:
    """Match messages past the end of their topic partition. Predicate pushdown can skip earlier Parquet files."""
    if not end_seqs:
        return lit(False)
    end_seq = try_element_at(
        create_map(*[lit(x) for item in end_seqs.items() for x in item]),
        topic_partition_key(),
    )
    return (col("seq") > min(end_seqs.values())) & coalesce(
        col("seq") > end_seq, lit(False)
    )


def truncate_at_end_markers(
    messages: DataFrame, is_marker: Column, keep_marker: bool = False
) -> DataFrame:
    """Truncate each topic partition at its lowest-`seq` marker. Partitions without a marker are kept in full.

    There is only one end position per topic partition, so they are inlined in a filter to avoid shuffling messages.
    """
    df = with_partition(messages)
    markers = (
        df.filter(is_marker & col("topic").isNotNull())
        .groupBy(topic_partition_key())
        .agg(F.min("seq"))
        .collect()
    )
    end_seqs = {key: seq if keep_marker else seq - 1 for key, seq in markers}
    return df.filter(~is_past_end(end_seqs)).select(*messages.columns)
