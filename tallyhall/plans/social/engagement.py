"""Engagement metrics for posts and their owners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tallyhall.functions.sketches import distinct_estimate, distinct_sketch
from tallyhall.functions.text import clip_ends
from tallyhall.operators.leaders import top_k
from tallyhall.plans.social.events import (
    COMMENT,
    KINDS,
    POST_KEY,
    count_engagements,
    parse_events,
    extract_recipients,
)
from tallyhall.scratch import spool

ACTIVITY_COLUMNS = (*[f"{kind}s" for kind in KINDS], "recipients")


def post_engagement(log: DataFrame) -> DataFrame:
    """Count the likes, comments, shares, share recipients and distinct actors of each post."""
    kind_counts = [count_if(col("kind") == kind).alias(f"{kind}s") for kind in KINDS]
    per_actor = (
        parse_events(log)
        .groupBy(*POST_KEY, "actor")
        .agg(*kind_counts, F.sum(size(extract_recipients())).alias("recipients"))
    )
    return per_actor.groupBy(*POST_KEY).agg(
        *[F.sum(name).alias(name) for name in ACTIVITY_COLUMNS],
        count("*").alias("actors"),
    )


def get_top_fans(log: DataFrame, limit: int = 5) -> DataFrame:
    """Return each owner's top actors by event count, excluding the owner. Ties are broken by ascending handle."""
    top_fans = top_k(
        count_engagements(log), ["owner"], [desc("event_count"), "actor"], limit
    )
    return top_fans.select("owner", "place", "actor", "event_count")


def latest_comments(log: DataFrame, limit: int = 5) -> DataFrame:
    """Return each post's comment count and the actors and unquoted texts of its latest comments, newest first."""
    comments = spool(
        parse_events(log, COMMENT)
        .filter(col("payload").isNotNull())
        .select(*POST_KEY, "seq", "actor", "payload")
    )
    sorted_comments = sort_array(
        collect_list(struct("place", "actor", clip_ends(col("payload")).alias("text")))
    )
    latest_comments = top_k(comments, POST_KEY, [desc("seq")], limit)
    latest_by_post = latest_comments.groupBy(*POST_KEY).agg(
        sorted_comments["actor"].alias("actors"), sorted_comments["text"].alias("texts")
    )
    return (
        comments.groupBy(*POST_KEY)
        .agg(count("*").alias("comments"))
        .join(latest_by_post, list(POST_KEY))
    )


def estimate_owner_reach(log: DataFrame) -> DataFrame:
    """Return each owner's event count and approximate distinct count of actors and recipients, excluding the owner."""
    handles = posexplode(concat(array("actor"), extract_recipients())).alias(
        "position", "handle"
    )
    non_owner_handle = when(col("handle") != col("owner"), col("handle"))
    return (
        parse_events(log)
        .select("owner", handles)
        .groupBy("owner")
        .agg(
            count_if(col("position") == 0).alias("event_count"),
            distinct_estimate(distinct_sketch(non_owner_handle)).alias("reach"),
        )
    )
