"""End-to-end batch backfill of the topics and the three reports from a stored log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhall.functions.text import END_MARKER
from tallyhall.operators.concurrency import run_concurrently
from tallyhall.operators.end_markers import truncate_at_end_markers
from tallyhall.plans.judge.events import parse_lines
from tallyhall.plans.judge.ingest import ANALYSIS_RULES, find_rejections
from tallyhall.plans.judge.reports import (
    LEADERBOARD,
    PROBLEM_STATS,
    USER_STATS,
    Report,
    union_summaries,
)
from tallyhall.plans.judge.routing import JudgeTopics, route_log
from tallyhall.scratch import workspace
from tallyhall.sources.tables import replace_table
from tallyhall.sources.topics import FolderTopics, decode_messages

_REPORTS = (PROBLEM_STATS, LEADERBOARD, USER_STATS)
_UNUSED_FIELDS = (
    "problem_id",
    "submission_id",
    "runtime_text",
    "time_taken_text",
    "upvotes_text",
)


def run_report(report: Report, messages: DataFrame, output_dir: str) -> DataFrame:
    """Write `totals` and `report` from stored messages up to each topic's end marker, and return the summary."""
    return _write_report(
        report,
        report.totals(
            truncate_at_end_markers(
                decode_messages(messages), report.is_end(col("line"))
            )
        ),
        output_dir,
    )


def backfill(
    log: DataFrame, output_dir: str, topic_names: JudgeTopics = JudgeTopics()
) -> DataFrame:
    """Write the same output as the router and the three consumers, and return one row per report item.

    Writes `topics`, `malformed`, and each report's `<name>/totals` and `<name>/report` to `output_dir`.
    Every step overwrites its own output, so rerunning after a failure is idempotent.

    Routing gives each report all lines of its event kinds and all end markers, so the reports can read
    the log directly. It is parsed once for all reports while the topics are being written.
    """
    spark = log.sparkSession
    topic_store = FolderTopics(spark, f"{output_dir}/topics")
    with workspace(spark) as persist:
        events, _ = run_concurrently(
            spark,
            lambda: persist(_parse_log(log)),
            lambda: topic_store.replace(route_log(log, topic_names)),
        )
        malformed_or_markers = events.filter(col("line").isNotNull())
        marker_seqs = {
            report.name: when(report.is_end(col("line")), col("seq"))
            for report in _REPORTS
        }
        end_seqs = malformed_or_markers.agg(
            *[F.min(seq).alias(name) for name, seq in marker_seqs.items()]
        ).first()

        def backfill_report(report: Report) -> DataFrame:
            is_before_end = coalesce(col("seq") < end_seqs[report.name], lit(True))
            return _write_report(
                report,
                report.add_up(events.filter(is_before_end)),
                f"{output_dir}/{report.name}",
            )

        write_malformed = partial(
            replace_table,
            find_rejections(malformed_or_markers),
            f"{output_dir}/malformed",
        )
        *summaries, _ = run_concurrently(
            spark,
            *[partial(backfill_report, report) for report in _REPORTS],
            write_malformed,
        )
    return union_summaries(*summaries)


def _parse_log(log: DataFrame) -> DataFrame:
    """Parse lines into typed fields, keeping the raw text only for malformed lines and possible end markers."""
    parallelism = log.sparkSession.sparkContext.defaultParallelism
    if 2 * log.rdd.getNumPartitions() <= parallelism:
        log = log.repartition(parallelism, "seq")
    is_malformed = coalesce(*[rule.fault() for rule in ANALYSIS_RULES]).isNotNull()
    raw_line = when(is_malformed | col("line").contains(END_MARKER), col("line"))
    return (
        parse_lines(log, ANALYSIS_RULES)
        .withColumn("line", raw_line)
        .drop(*_UNUSED_FIELDS)
    )


def _write_report(report: Report, totals: DataFrame, output_dir: str) -> DataFrame:
    return report.publish(replace_table(totals, f"{output_dir}/totals"), output_dir)
