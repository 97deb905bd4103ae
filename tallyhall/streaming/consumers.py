"""The three consumers of the contest site's topics.

Each maintains its totals in `<folder>/totals`, quarantines malformed messages with a reason, and writes its
JSON report to `<folder>/report` once all its topics have ended or the input is exhausted. Messages are not
deduplicated: a redelivered message is counted again, like any duplicate line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tallyhall.functions.text import payload_fault
from tallyhall.plans.judge import reports
from tallyhall.plans.judge.events import COMPETITION, PROBLEM, parse_lines
from tallyhall.plans.judge.routing import JudgeTopics
from tallyhall.sources.topics import decode_messages
from tallyhall.streaming.ledger import Ledger, to_journal_entries


def problem_stats(
    messages: DataFrame, folder: str, topic: str = PROBLEM, every: str | None = None
) -> DataFrame:
    """Report the most used languages and the hardest categories from the practice topic."""
    return consume_messages(reports.PROBLEM_STATS, messages, folder, [topic], every)


def leaderboard(
    messages: DataFrame, folder: str, topic: str = COMPETITION, every: str | None = None
) -> DataFrame:
    """Report each user's points per competition from the contest topic."""
    return consume_messages(reports.LEADERBOARD, messages, folder, [topic], every)


def user_stats(
    messages: DataFrame,
    folder: str,
    topics: JudgeTopics = JudgeTopics(),
    every: str | None = None,
) -> DataFrame:
    """Report each user's rating and upvotes across all three topics. Lines are classified by event type, not topic."""
    return consume_messages(reports.USER_STATS, messages, folder, topics, every)


def consume_messages(
    report: reports.Report,
    messages: DataFrame,
    folder: str,
    topics: Sequence[str],
    every: str | None = None,
) -> DataFrame:
    """Aggregate a message stream into a report's totals, write the report, and return its summary."""
    ledger = Ledger(classify_messages(report, messages, topics), folder)
    ledger.run(topics, every)
    return report.publish(ledger.totals(), folder)


def classify_messages(
    report: reports.Report, messages: DataFrame, topics: Sequence[str]
) -> DataFrame:
    """Parse and classify the topics' messages using the report's rules, and return them as journal entries."""
    reject_reason = coalesce(
        payload_fault(col("payload")),
        when(col("token_count") == 0, "blank"),
        *[rule.fault() for rule in report.rules],
    )
    parsed_df = parse_lines(decode_messages(messages, topics), report.rules)
    return to_journal_entries(
        parsed_df,
        report.is_end(col("line")),
        report.counts(),
        reject_reason,
        report.keys,
        report.measures(),
    )
