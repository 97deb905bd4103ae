"""Command-line interface with one subcommand per job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhall.catalog import QUERIES
from tallyhall.plans.judge.backfill import backfill
from tallyhall.plans.judge.routing import JudgeTopics
from tallyhall.plans.medals.report import write_medal_report
from tallyhall.plans.social.routing import SocialTopics
from tallyhall.session import build_session
from tallyhall.sources.schemas import GAMES_YEARS
from tallyhall.sources.tables import read_log, replace_table, stream_log
from tallyhall.sources.text_logs import read_text_log
from tallyhall.sources.topics import (
    FolderTopics,
    KafkaTopicStore,
    TopicStore,
    decode_messages,
)
from tallyhall.streaming import consumers, routers, social, topic_care
from tallyhall.streaming.ledger import read_rejected_messages
from tallyhall.streaming.site import archive_and_report

_ROUTERS = {
    "route-judge": (routers.route_judge_log, JudgeTopics),
    "route-social": (routers.route_social_log, SocialTopics),
}

# Subcommand -> (consumer job, the site's topics class, topic field to subscribe to or None for all).
_CONSUMERS = {
    "problem-stats": (consumers.problem_stats, JudgeTopics, "problem"),
    "leaderboard": (consumers.leaderboard, JudgeTopics, "competition"),
    "user-stats": (consumers.user_stats, JudgeTopics, None),
    "end-barrier": (topic_care.end_barrier, JudgeTopics, None),
    "archive": (topic_care.archive_topics, JudgeTopics, None),
    "archive-and-report": (archive_and_report, JudgeTopics, None),
    "owner-activity": (social.owner_activity, SocialTopics, None),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_get_docstring_summary(query)}")
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("tallyhall").setLevel(logging.INFO)
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each job subcommand sets `run` to a handler that takes `(spark, args)`."""
    parser = ArgumentParser(
        prog="tallyhall", description="Score, rank and route competition data on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    subparsers.add_parser("list", help="List the queries.")

    query_parser = add_command(
        "query", "Run a query on a folder of Parquet tables.", _run_query
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")

    rejects_parser = add_command(
        "rejects",
        "Show the malformed messages that a consumer has set aside.",
        _run_rejects,
    )
    rejects_parser.add_argument("folder")

    for subparser in (query_parser, rejects_parser):
        subparser.add_argument(
            "--output",
            help="write the result here as Parquet instead of showing its first rows",
        )

    report_parser = add_command(
        "medal-report",
        "Write the report of best athletes and coaches from CSV files.",
        _run_medal_report,
    )
    report_parser.add_argument(
        "athletes",
        nargs=len(GAMES_YEARS),
        help=f"the entries of {', '.join(map(str, GAMES_YEARS))}",
    )
    for name in ("coaches", "medals", "output"):
        report_parser.add_argument(name)
    report_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no value holds a line break, so files can be split",
    )

    backfill_parser = add_command(
        "backfill",
        "Take a stored contest-site log to topics and reports.",
        _run_backfill,
    )
    backfill_parser.add_argument("log")
    backfill_parser.add_argument("output")
    backfill_parser.add_argument(
        "--text",
        action="store_true",
        help="the log is plain text and not a Parquet table",
    )

    collector_parser = add_command(
        "collect-log", _get_docstring_summary(routers.collect_text_log), _run_collector
    )
    collector_parser.add_argument("text_path")
    collector_parser.add_argument("log")
    collector_parser.add_argument(
        "--file-times",
        action="store_true",
        help="date each line by its file's last change",
    )
    _add_stream_options(collector_parser)

    for name, (job, site) in _ROUTERS.items():
        router_parser = add_command(
            name, _get_docstring_summary(job), partial(_run_router, job, site)
        )
        router_parser.add_argument("log")
        _add_stream_options(router_parser, site())

    for name, (job, site, topic_field) in _CONSUMERS.items():
        _add_stream_options(
            add_command(
                name,
                _get_docstring_summary(job),
                partial(_run_consumer, job, site, topic_field),
            ),
            site(),
        )
    return parser


def _add_stream_options(
    parser: ArgumentParser, topic_names: Sequence[str] = ()
) -> None:
    parser.add_argument(
        "--folder",
        required=True,
        help="the job's checkpoint, tables and report; reuse it to resume",
    )
    parser.add_argument(
        "--every",
        help="keep running with batches at this interval, such as '30 seconds'",
    )
    if topic_names:
        transport_group = parser.add_mutually_exclusive_group(required=True)
        transport_group.add_argument(
            "--topics", help="the folder that holds the topics"
        )
        transport_group.add_argument("--kafka", help="Kafka bootstrap servers")
        parser.add_argument(
            "--names",
            nargs=3,
            default=topic_names,
            help=f"default: {' '.join(topic_names)}",
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _topics(spark: SparkSession, args: Namespace) -> TopicStore:
    return (
        KafkaTopicStore(spark, args.kafka)
        if args.kafka
        else FolderTopics(spark, args.topics)
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        replace_table(df, output_path)
    else:
        df.show(truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args.output)


def _run_rejects(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(
        decode_messages(read_rejected_messages(spark, args.folder)), args.output
    )


def _run_medal_report(spark: SparkSession, args: Namespace) -> None:
    athlete_paths = dict(zip(GAMES_YEARS, args.athletes))
    write_medal_report(
        spark,
        athlete_paths,
        args.coaches,
        args.medals,
        args.output,
        multiline=not args.single_line,
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    backfill((read_text_log if args.text else read_log)(spark, args.log), args.output)


def _run_collector(spark: SparkSession, args: Namespace) -> None:
    routers.collect_text_log(
        spark, args.text_path, args.log, args.folder, args.every, args.file_times
    )


def _run_router(
    job: Callable[..., None], site: type, spark: SparkSession, args: Namespace
) -> None:
    job(
        stream_log(spark, args.log),
        _topics(spark, args),
        args.folder,
        site(*args.names),
        args.every,
    )


def _run_consumer(
    job: Callable[..., DataFrame],
    site: type,
    only: str | None,
    spark: SparkSession,
    args: Namespace,
) -> None:
    topic_names = site(*args.names)
    subscription = getattr(topic_names, only) if only else topic_names
    messages = _topics(spark, args).subscribe([subscription] if only else topic_names)
    job(messages, args.folder, subscription, args.every).show()
