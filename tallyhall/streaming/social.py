"""Streaming views of the social network. Late events are never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    size,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from tallyhall.functions.calendar import MICROS_PER_MINUTE, SECONDS_PER_DAY, utc_day
from tallyhall.functions.scoring import lookup
from tallyhall.functions.text import payload_fault
from tallyhall.operators.joins import skew_join
from tallyhall.operators.leaders import top_k
from tallyhall.plans.social.events import (
    COMMENT,
    KINDS,
    LIKE,
    POST_KEY,
    SHARE,
    parse_events,
    extract_recipients,
)
from tallyhall.plans.social.routing import (
    SocialTopics,
    is_stop_marker,
    with_decoded_fields,
)
from tallyhall.sources.stores import LOAD_COLUMN, AppendTable, UpsertTable
from tallyhall.streaming.ledger import Ledger, to_journal_entries
from tallyhall.streaming.runner import run_stream

_SECONDS_PER_HOUR = 3600
_WINDOW_HOURS = 6
_HOURLY_SCHEMA = "owner string, post_id string, hour bigint, count bigint, day bigint"
_TRENDING_SCHEMA = "window_start timestamp, place int, owner string, post_id string, event_count bigint"
_MATCH_SCHEMA = "share_seq bigint, like_seq bigint, owner string, post_id string, sender string, recipient string"


def owner_activity(
    messages: DataFrame,
    folder: str,
    topics: SocialTopics = SocialTopics(),
    every: str | None = None,
) -> DataFrame:
    """Count likes, comments, shares and share recipients per owner.

    Each of the three JSON topics is read up to its stop marker. To avoid double counting, likes and
    comments come from their dedicated topics and only shares come from the combined topic.
    """
    fields, topic = col("fields"), col("topic")
    is_combined_topic = topic == topics.everything
    share_kind = when(get(fields, 0) == SHARE, SHARE)

    def get_field(offset_from_owner: int) -> Column:
        return get(
            fields,
            when(is_combined_topic, offset_from_owner + 2).otherwise(offset_from_owner),
        )

    decoded = with_decoded_fields(messages.filter(topic.isin(*topics))).withColumns(
        {
            "kind": lookup(
                topic, {topics.comments: COMMENT, topics.likes: LIKE}, share_kind
            ),
            "owner": get_field(0),
        }
    )
    measures = {f"{kind}s": (col("kind") == kind).cast("long") for kind in KINDS}
    measures["recipients"] = size(extract_recipients(get_field(2))).cast("long")
    is_post_event = col("kind").isNotNull() & get_field(1).isNotNull()
    parse_error = coalesce(
        payload_fault(col("payload")), when(fields.isNull(), "bad_json")
    )

    ledger = Ledger(
        to_journal_entries(
            decoded, is_stop_marker(), is_post_event, parse_error, ["owner"], measures
        ),
        folder,
    )
    ledger.run(topics, every)
    return ledger.totals().select("owner", *measures)


def trending_posts(
    log: DataFrame, folder: str, count: int = 10, every: str | None = None
) -> DataFrame:
    """Return the top posts by event count in six-hour sliding windows that start on each UTC hour.

    The stream is stateless. Hourly counts per post are stored in a table partitioned by day, and each
    batch recomputes only the windows it affects for its own posts. Counts never decrease, so a window's
    new top posts must be among its stored top posts and the posts in the batch.
    """
    spark, hour = log.sparkSession, col("hour")
    epoch_seconds = unix_seconds("logged_at")
    events = parse_events(log.filter(col("logged_at").isNotNull())).select(
        *POST_KEY, floor(epoch_seconds / _SECONDS_PER_HOUR).alias("hour")
    )
    history = AppendTable(
        spark, f"{folder}/hours", StructType.fromDDL(_HOURLY_SCHEMA), "day"
    )

    def get_top_posts(df: DataFrame) -> DataFrame:
        latest_counts = df.groupBy("window_start", *POST_KEY).agg(
            F.max("event_count").alias("event_count")
        )
        return top_k(
            latest_counts, ["window_start"], [desc("event_count"), *POST_KEY], count
        )

    rankings = UpsertTable(
        spark, f"{folder}/table", StructType.fromDDL(_TRENDING_SCHEMA), get_top_posts
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_counts = (
            batch_df.groupBy(*POST_KEY, "hour")
            .count()
            .withColumn("day", floor(hour * _SECONDS_PER_HOUR / SECONDS_PER_DAY))
        )
        batch_days = history.append(batch_id, hourly_counts.hint("rebalance", "day"))
        history_df = history.read(
            {int(day) + offset for day in batch_days for offset in (-1, 0, 1)}
        )
        is_current_batch = col(LOAD_COLUMN) == str(batch_id)
        window_start = explode(sequence(hour - (_WINDOW_HOURS - 1), hour)).alias(
            "first_hour"
        )
        updated_counts = (
            skew_join(
                history_df,
                history_df.filter(is_current_batch).select(*POST_KEY).distinct(),
                POST_KEY,
                "semi",
            )
            .select("*", window_start)
            .groupBy(
                timestamp_seconds(col("first_hour") * _SECONDS_PER_HOUR).alias(
                    "window_start"
                ),
                *POST_KEY,
            )
            .agg(
                F.sum("count").alias("event_count"),
                F.max(is_current_batch).alias("is_touched"),
            )
            .filter("is_touched")
        )
        rankings.upsert(batch_id, updated_counts.withColumn("place", lit(None)))

    run_stream(events, folder, process_batch, every)
    return rankings.read()


def share_to_like(
    log: DataFrame, folder: str, within_minutes: int = 60, every: str | None = None
) -> DataFrame:
    """Join each share to its recipients' likes of the same post made at most `within_minutes` later.

    Events can arrive arbitrarily out of order, so a stream-stream join would need unbounded state.
    Instead, events are stored in a table partitioned by day, and each batch is joined only with its own
    and neighboring days. Each pair is emitted once, in the batch where its second event arrives.
    """
    spark = log.sparkSession
    is_share = col("kind") == SHARE
    recipients = when(is_share, array_distinct(extract_recipients())).otherwise(
        array("actor")
    )
    events = parse_events(log.filter(col("logged_at").isNotNull()), SHARE, LIKE).select(
        "kind",
        "seq",
        *POST_KEY,
        "actor",
        explode(recipients).alias("recipient"),
        unix_micros("logged_at").alias("micros"),
        utc_day(col("logged_at")).alias("day"),
    )
    history = AppendTable(spark, f"{folder}/events", events.schema, "day")
    matches = UpsertTable(
        spark,
        f"{folder}/table",
        StructType.fromDDL(_MATCH_SCHEMA),
        combine=lambda df: df,
    )
    max_day_offset = within_minutes * 60 // SECONDS_PER_DAY + 1

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_days = history.append(batch_id, batch_df.hint("rebalance", "day"))
        history_df = history.read(
            {
                int(day) + offset
                for day in batch_days
                for offset in range(-max_day_offset, max_day_offset + 1)
            }
        )
        is_current_batch = col(LOAD_COLUMN) == str(batch_id)
        new_share_matches = _join_shares_to_likes(
            history_df.filter(is_current_batch), history_df, within_minutes
        )
        old_share_matches = _join_shares_to_likes(
            history_df.filter(~is_current_batch),
            history_df.filter(is_current_batch),
            within_minutes,
        )
        matches.upsert(batch_id, new_share_matches.unionByName(old_share_matches))

    run_stream(events, folder, process_batch, every)
    return matches.read()


def _join_shares_to_likes(
    share_side: DataFrame, like_side: DataFrame, within_minutes: int
) -> DataFrame:
    """Range join shares to likes on time buckets of `within_minutes`, so each like probes only two buckets."""
    max_delay_micros = within_minutes * MICROS_PER_MINUTE
    micros = col("micros")
    bucket_start = micros - pmod(micros, lit(max_delay_micros))
    join_keys = [*POST_KEY, "recipient", "slot"]
    shares = (
        share_side.filter(col("kind") == SHARE)
        .withColumn("slot", bucket_start)
        .select(
            *join_keys,
            col("seq").alias("share_seq"),
            col("actor").alias("sender"),
            micros.alias("shared"),
        )
    )
    likes = (
        like_side.filter(col("kind") == LIKE)
        .withColumn(
            "slot", explode(array(bucket_start, bucket_start - max_delay_micros))
        )
        .select(*join_keys, col("seq").alias("like_seq"), micros.alias("liked"))
    )
    return skew_join(shares, likes, join_keys).filter(
        (col("liked") - col("shared")).between(0, max_delay_micros)
    )
