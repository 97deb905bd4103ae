"""Entry points that run the streaming jobs against the tables in a data folder.

Each reads its table as a stream until the input is exhausted, and writes its checkpoint and tables to a
new folder under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.plans.judge.routing import JudgeTopics, extract_message_texts
from tallyhall.plans.medals.entries import union_editions
from tallyhall.plans.social.routing import SocialTopics, read_topics
from tallyhall.scratch import new_scratch_path
from tallyhall.sources.tables import read_editions, stream_table
from tallyhall.sources.topics import FolderTopics
from tallyhall.streaming import (
    consumers,
    medals,
    routers,
    social,
    submissions,
    topic_care,
)


def _stream_judge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "judge_log")


def _stream_judge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "judge_messages")


def _stream_social_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "social_log")


def _build_social_topics(spark: SparkSession, data_dir: str) -> FolderTopics:
    folder = new_scratch_path(spark, "social-router")
    topic_store = FolderTopics(spark, f"{folder}/topics")
    routers.route_social_log(_stream_social_log(spark, data_dir), topic_store, folder)
    return topic_store


def stream_route_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the contest site's log lines to topics by event type, and return the topics' contents."""
    folder = new_scratch_path(spark, "judge-router")
    topic_store = FolderTopics(spark, f"{folder}/topics")
    routers.route_judge_log(_stream_judge_log(spark, data_dir), topic_store, folder)
    return extract_message_texts(topic_store.read(JudgeTopics()))


def stream_route_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the social log as JSON to the comment, like and catch-all topics, and return their contents."""
    return read_topics(_build_social_topics(spark, data_dir))


def stream_problem_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the practice topic incrementally, and report the most used languages and hardest categories."""
    return consumers.problem_stats(
        _stream_judge_messages(spark, data_dir),
        new_scratch_path(spark, "problem-stats"),
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the contest topic incrementally, and report each user's points per competition."""
    return consumers.leaderboard(
        _stream_judge_messages(spark, data_dir), new_scratch_path(spark, "leaderboard")
    )


def stream_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and upvotes from all topics incrementally, and report them with the top contributors."""
    return consumers.user_stats(
        _stream_judge_messages(spark, data_dir), new_scratch_path(spark, "user-stats")
    )


def stream_end_barrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal when all three topics have ended, and count the messages past their end markers."""
    return topic_care.end_barrier(
        _stream_judge_messages(spark, data_dir), new_scratch_path(spark, "end-barrier")
    )


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a decoded, deduplicated archive of all topic messages."""
    return topic_care.archive_topics(
        _stream_judge_messages(spark, data_dir), new_scratch_path(spark, "archive")
    ).drop("payload")


def stream_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly verdict counts for a site health dashboard."""
    return submissions.hourly_verdicts(
        _stream_judge_log(spark, data_dir), new_scratch_path(spark, "hourly-verdicts")
    )


def stream_practice_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's practice activity, ending a session after more than 30 minutes of inactivity."""
    return submissions.practice_sessions(
        _stream_judge_log(spark, data_dir), new_scratch_path(spark, "sessions")
    )


def stream_first_solves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each user first solved each practice problem."""
    return submissions.first_solves(
        _stream_judge_log(spark, data_dir), new_scratch_path(spark, "first-solves")
    )


def stream_owner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the social log, consume its topics, and maintain running engagement totals per post owner."""
    messages = _build_social_topics(spark, data_dir).subscribe(SocialTopics())
    return social.owner_activity(messages, new_scratch_path(spark, "owner-activity"))


def stream_trending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten posts by event count over a six-hour window that slides hourly."""
    return social.trending_posts(
        _stream_social_log(spark, data_dir), new_scratch_path(spark, "trending")
    )


def stream_share_to_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute likes to preceding shares within a one-hour attribution window."""
    return social.share_to_like(
        _stream_social_log(spark, data_dir), new_scratch_path(spark, "share-to-like")
    )


def stream_medal_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live medal standings per sport and country."""
    entries = union_editions(read_editions(spark, data_dir))
    medal_stream = stream_table(spark, data_dir, "medals")
    return medals.medal_standings(
        medal_stream, entries, new_scratch_path(spark, "medal-standings")
    )
