"""A single streaming job that reads the contest site's topics once to archive them and build all reports."""

import threading
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhall.operators.concurrency import run_concurrently
from tallyhall.operators.end_markers import topic_partition_key, get_topic_names
from tallyhall.plans.judge.reports import Report, union_summaries, get_subscriptions
from tallyhall.plans.judge.routing import JudgeTopics
from tallyhall.streaming.consumers import classify_messages
from tallyhall.streaming.ledger import Ledger
from tallyhall.streaming.runner import run_stream
from tallyhall.streaming.topic_care import MessageArchive


def archive_and_report(
    messages: DataFrame,
    folder: str,
    topics: JudgeTopics = JudgeTopics(),
    every: str | None = None,
) -> DataFrame:
    """Archive the three topics, maintain running totals for all three reports, and publish them at the end.

    Topics may have any number of partitions, each with its own end marker. A live run returns once every
    topic has a marker and all pending messages are consumed. Output goes to `<folder>/archive` and one
    consumer directory per report. Returns one row per report item, plus an `archive` section with the
    distinct message count for each topic or partition.
    """
    spark = messages.sparkSession
    subscriptions = get_subscriptions(topics)
    archive = MessageArchive(spark, folder, topics)
    ledgers = {
        report.name: Ledger(
            classify_messages(report, messages, report_topics),
            f"{folder}/{report.name}",
        )
        for report, report_topics in subscriptions
    }
    stop_event = threading.Event()

    def stop_if_complete(*ledger_ends: dict[str, int]) -> None:
        if set(topics) <= get_topic_names(
            name for end_seqs in ledger_ends for name in end_seqs
        ):
            stop_event.set()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def update_ledger(report: Report, report_topics: list[str]) -> dict[str, int]:
            return ledgers[report.name].record(
                classify_messages(report, batch_df, report_topics), batch_id
            )

        batch_df.persist()
        try:
            ledger_tasks = [
                partial(update_ledger, *subscription) for subscription in subscriptions
            ]
            _, *ledger_ends = run_concurrently(
                spark, partial(archive.land, batch_df, batch_id), *ledger_tasks
            )
        finally:
            batch_df.unpersist()
        stop_if_complete(*ledger_ends)

    def publish_report(report: Report) -> DataFrame:
        return report.publish(ledgers[report.name].totals(), f"{folder}/{report.name}")

    if every:
        stop_if_complete(*[ledger.ends() for ledger in ledgers.values()])
    run_stream(messages, folder, process_batch, every, stop_event)
    summaries = run_concurrently(
        spark, *[partial(publish_report, report) for report, _ in subscriptions]
    )
    archive_counts = (
        archive.read()
        .groupBy(topic_partition_key().alias("name"))
        .agg(count("*").alias("amount"))
    )
    return union_summaries(*summaries).unionByName(
        archive_counts.withColumn("section", lit("archive")), allowMissingColumns=True
    )
