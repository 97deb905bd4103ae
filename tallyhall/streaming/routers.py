"""Streaming jobs that ingest logs and publish them to topics."""

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhall import files
from tallyhall.functions.text import starts_with_end_marker
from tallyhall.plans.judge import routing as judge_routing
from tallyhall.plans.judge.routing import JudgeTopics
from tallyhall.plans.social import routing as social_routing
from tallyhall.plans.social.routing import SocialTopics
from tallyhall.sources.stores import LOAD_COLUMN
from tallyhall.sources.tables import build_file_stream_reader, to_stream_path
from tallyhall.sources.text_logs import number_lines, with_source_metadata
from tallyhall.sources.topics import TopicStore
from tallyhall.streaming.runner import run_stream

_SEQS_PER_LOAD = 2**40


def collect_text_log(
    spark: SparkSession,
    text_path: str,
    log_path: str,
    folder: str,
    every: str | None = None,
    file_times: bool = False,
) -> None:
    """Ingest a text file, or files arriving in a folder, into a log table, assigning each line a sequence number."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_seq = (
            files.count_files(spark, log_path, f"{LOAD_COLUMN}=*") * _SEQS_PER_LOAD + 1
        )
        with files.staging_folder(spark, log_path) as staging_path:
            number_lines(batch_df, first_seq, work_folder=staging_path).write.parquet(
                f"{staging_path}/log"
            )
            files.publish_if_absent(
                spark,
                f"{staging_path}/log",
                f"{log_path}/{LOAD_COLUMN}={_get_load_name(spark, folder, batch_id)}",
            )

    files.make_folder(spark, log_path)
    text_stream = build_file_stream_reader(
        spark, StructType.fromDDL("value string")
    ).text(to_stream_path(spark, text_path))
    run_stream(
        with_source_metadata(text_stream, file_times), folder, process_batch, every
    )


def route_judge_log(
    log: DataFrame,
    topics: TopicStore,
    folder: str,
    names: JudgeTopics = JudgeTopics(),
    every: str | None = None,
) -> None:
    """Publish the contest site's log to its three topics."""

    def publish_batch(messages: DataFrame, batch_id: int) -> None:
        topics.publish(_get_load_name(log.sparkSession, folder, batch_id), messages)

    run_stream(judge_routing.route_log(log, names), folder, publish_batch, every)


def route_social_log(
    log: DataFrame,
    topics: TopicStore,
    folder: str,
    names: SocialTopics = SocialTopics(),
    every: str | None = None,
) -> None:
    """Publish the social log to its three topics as JSON, up to its first end marker.

    Before each batch, a second stream scans all available input for markers, so the result does not depend
    on how a backlog is batched. Lines past the marker reach the topics only if published before it arrived.
    The stop message carries the marker's `seq`, which readers and consumers use to filter them out.
    """
    spark = log.sparkSession
    ends_folder = f"{folder}/ends"
    markers = log.filter(starts_with_end_marker(col("line"))).select("seq")
    stop_event = threading.Event()
    if files.exists(spark, ends_folder):
        stop_event.set()

    def save_end_marker(markers_df: DataFrame, _: int) -> None:
        """Persist the lowest marker `seq` across batches and restarts as the name of an empty folder."""
        (min_seq,) = markers_df.agg(F.min("seq")).first()
        if min_seq is not None:
            files.make_folder(spark, f"{ends_folder}/{min_seq}")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_stream(markers, f"{folder}/markers", save_end_marker)
        end_seq = min(map(int, files.list_file_names(spark, ends_folder)), default=None)
        filtered_df = (
            batch_df if end_seq is None else batch_df.filter(col("seq") <= end_seq)
        )
        topics.publish(
            _get_load_name(spark, folder, batch_id),
            social_routing.route(filtered_df, names),
        )
        if end_seq is not None:
            stop_event.set()

    run_stream(log, folder, publish_batch, every, stop_event)


def _get_load_name(spark: SparkSession, folder: str, batch_id: int) -> str:
    """Prefix the batch ID with a job ID persisted in `folder`, since batch IDs are unique only within a job folder."""
    job_id_folder = f"{folder}/identity"
    if not files.count_files(spark, job_id_folder):
        files.make_folder(spark, f"{job_id_folder}/{uuid.uuid4().hex}")
    return f"{files.list_file_names(spark, job_id_folder)[0]}-{batch_id:010d}"
