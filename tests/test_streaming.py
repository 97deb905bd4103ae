"""Streaming jobs must converge to the batch result regardless of micro-batch boundaries and restarts.

All log lines and messages here are synthetic.
"""

import json
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql.types import StructType

from tallyhall.cli import main
from tallyhall.plans.judge.routing import JudgeTopics, extract_message_texts
from tallyhall.plans.medals.entries import union_editions
from tallyhall.plans.social.routing import SocialTopics, read_topics
from tallyhall.sources.schemas import LOG_SCHEMA, MESSAGES_SCHEMA, TABLE_SCHEMAS
from tallyhall.sources.stores import AppendTable
from tallyhall.sources.tables import build_file_stream_reader, read_editions, read_log
from tallyhall.sources.topics import FolderTopics, from_kafka_records
from tallyhall.streaming import (
    consumers,
    medals,
    routers,
    social,
    sql,
    submissions,
    topic_care,
)
from tallyhall.streaming.ledger import read_rejected_messages
from tallyhall.streaming.site import archive_and_report
from tests import odd_rows
from tests.support import (
    MULTI_PARTITION_NON_UTC_CONF,
    assert_same_table,
    write_stream_file,
    get_executed_plan,
    create_df,
    minutes_after_start,
    read_document,
    sorted_rows,
    run_sql,
    settings,
)


class StreamHarness:
    """Run a streaming job with a file source directory and a separate working directory."""

    def __init__(self, spark, root, schema):
        self.spark = spark
        self.schema = schema
        self.source = root / "source"
        self.folder = root / "job"

    def run(self, job, rows=(), **options):
        """Write the rows to a new source file, then start or restart the job."""
        write_stream_file(self.source, rows, self.schema)
        return job(
            build_file_stream_reader(self.spark, self.schema).parquet(str(self.source)),
            str(self.folder),
            **options,
        )

    def crash_before_commit(self):
        """Delete the last checkpoint commit to simulate a crash after the batch was written, forcing a replay."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()


def corrupt_files(folder):
    """Corrupt a folder's part files to verify that a job does not read them."""
    for part in folder.rglob("part-*"):
        part.write_bytes(b"spoilt")


def build_messages(topic, lines):
    return [
        (seq, topic, None, line.encode() if isinstance(line, str) else line)
        for seq, line in lines.items()
    ]


def routed_judge_log(log, folder):
    topic_store = FolderTopics(log.sparkSession, f"{folder}/topics")
    routers.route_judge_log(log, topic_store, folder)
    return extract_message_texts(topic_store.read(JudgeTopics()))


def routed_social_log(log, folder):
    topic_store = FolderTopics(log.sparkSession, f"{folder}/topics")
    routers.route_social_log(log, topic_store, folder)
    return read_topics(topic_store)


def owner_activity(log, folder):
    topic_names = SocialTopics("said", "liked", "every.thing")
    topic_store = FolderTopics(log.sparkSession, f"{folder}/topics")
    routers.route_social_log(log, topic_store, folder, topic_names)
    return social.owner_activity(
        topic_store.subscribe(topic_names), f"{folder}/consumer", topic_names
    )


JOBS = [
    (routed_judge_log, "judge_log", sql.ROUTED_JUDGE_LOG_SQL),
    (routed_social_log, "social_log", sql.ROUTED_SOCIAL_LOG_SQL),
    (consumers.problem_stats, "judge_messages", sql.PROBLEM_STATS_SQL),
    (consumers.leaderboard, "judge_messages", sql.LEADERBOARD_SQL),
    (consumers.user_stats, "judge_messages", sql.USER_STATS_SQL),
    (topic_care.end_barrier, "judge_messages", sql.END_BARRIER_SQL),
    (topic_care.archive_topics, "judge_messages", sql.TOPIC_ARCHIVE_SQL),
    (submissions.hourly_verdicts, "judge_log", sql.HOURLY_VERDICTS_SQL),
    (submissions.practice_sessions, "judge_log", sql.PRACTICE_SESSIONS_SQL),
    (submissions.first_solves, "judge_log", sql.FIRST_SOLVES_SQL),
    (owner_activity, "social_log", sql.OWNER_ACTIVITY_SQL),
    (social.trending_posts, "social_log", sql.TRENDING_POSTS_SQL),
    (social.share_to_like, "social_log", sql.SHARE_TO_LIKE_SQL),
]


def run_in_three_shuffled_batches_with_a_crash(spark, tmp_path, job, table):
    rows = odd_rows.generate_tables()[table]
    harness = StreamHarness(spark, tmp_path, TABLE_SCHEMAS[table])
    harness.run(job, rows[0::3])
    harness.run(job, rows[1::3])
    harness.crash_before_commit()
    return harness.run(job, rows[2::3])


@pytest.fixture(scope="class")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected job's final result. Planning dominates runtime, so jobs run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    run_job = partial(run_in_three_shuffled_batches_with_a_crash, spark)
    with settings(spark, MULTI_PARTITION_NON_UTC_CONF), ThreadPoolExecutor(4) as pool:
        yield {
            case["job"]: pool.submit(
                run_job, tmp_path_factory.mktemp("job"), case["job"], case["table"]
            )
            for case in cases
        }


class TestBatchingOrderAndRestarts:
    @pytest.mark.parametrize(
        ("job", "table", "statement"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
    )
    def test_matches_reference_sql(self, results, odd_dir, job, table, statement):
        expected = run_sql(odd_dir, statement)
        assert expected.num_rows > 0
        assert_same_table(results[job].result().drop("payload"), expected)


def test_medal_standings_match_reference_sql_across_batches_and_restarts(
    spark, odd_dir, tmp_path
):
    def job(stream_df, folder):
        return medals.medal_standings(
            stream_df, union_editions(read_editions(spark, odd_dir)), folder
        )

    standings_df = run_in_three_shuffled_batches_with_a_crash(
        spark, tmp_path, job, "medals"
    )
    assert_same_table(standings_df, run_sql(odd_dir, sql.MEDAL_STANDINGS_SQL))


def test_late_end_marker_retracts_messages_with_higher_seq(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, MESSAGES_SCHEMA)
    lines = {
        1: "solution u1 p s 2",
        5: "problem u1 p c Easy s Passed C 100",
        8: "solution u2 p s 9",
    }
    initial_stats_df = harness.run(
        consumers.user_stats, build_messages("solution", lines)
    )
    assert sorted_rows(initial_stats_df) == [
        ("u1", 1309, 2, False),
        ("u2", None, 9, True),
    ]
    assert sorted_rows(
        harness.run(consumers.user_stats, build_messages("solution", {7: "EOF"}))
    ) == [("u1", 1309, 2, True)]
    harness.crash_before_commit()
    assert sorted_rows(
        harness.run(consumers.user_stats, build_messages("solution", {3: "EOF now"}))
    ) == [("u1", None, 2, True)]
    assert json.loads(read_document(harness.folder / "report")) == {
        "best_contributor": ["u1"],
        "user_elo_rating": {},
    }


def test_malformed_messages_are_quarantined_with_reason(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, MESSAGES_SCHEMA)
    valid_line = "competition c1 u1 p c Easy s Passed C 10000 60"
    # Synthetic malformed messages.
    malformed_lines = {
        2: "competition c1",
        3: valid_line.replace("10000", "1.5"),
        4: valid_line + "m",
        5: None,
        6: b"\xff",
        7: " ",
    }
    rows = build_messages(
        "contests", {1: valid_line, **malformed_lines, 8: "heartbeat"}
    )
    assert sorted_rows(harness.run(consumers.leaderboard, rows, topic="contests")) == [
        ("c1", "u1", 100)
    ]
    assert json.loads(read_document(harness.folder / "report")) == {"c1": {"u1": 100}}
    reasons = [
        "too_few_tokens",
        "bad_runtime",
        "bad_time_taken",
        "null_payload",
        "bad_utf8",
        "blank",
    ]
    assert sorted_rows(read_rejected_messages(spark, str(harness.folder))) == [
        (topic, seq, reason, payload)
        for (seq, topic, _, payload), reason in zip(rows[1:], reasons)
    ]


def test_completion_is_signalled_once_and_only_when_every_topic_has_ended(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, MESSAGES_SCHEMA)
    completion_file = harness.folder / topic_care.COMPLETION_FILE
    status_df = harness.run(
        topic_care.end_barrier,
        build_messages("problem", {4: "EOF", 5: "EOF", 6: "EOF"}),
    )
    assert status_df.filter("complete").isEmpty() and not completion_file.exists()
    harness.run(
        topic_care.end_barrier,
        build_messages("competition", {7: "EOF"})
        + build_messages("solution", {8: "EOF"}),
    )
    status_df = harness.run(
        topic_care.end_barrier, build_messages("problem", {2: "EOF"})
    )
    assert json.loads(completion_file.read_text()) == {
        "problem": 4,
        "competition": 7,
        "solution": 8,
    }
    assert ("problem", 2, 4, 0, 3, True) in sorted_rows(status_df)


def test_archive_preserves_raw_payload_of_undecodable_messages(spark, tmp_path):
    # Synthetic invalid UTF-8 payload.
    archive_df = StreamHarness(spark, tmp_path, MESSAGES_SCHEMA).run(
        topic_care.archive_topics, build_messages("a", {1: b"x\xff", 2: "x"}) * 2
    )
    assert sorted_rows(archive_df) == [
        ("a", 1, None, "bad_utf8", None, b"x\xff"),
        ("a", 2, None, "ok", "x", None),
    ]


def test_late_event_merges_two_stored_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LOG_SCHEMA)
    line = "problem u1 p c Easy s Passed C 1"
    assert (
        harness.run(
            submissions.practice_sessions,
            [(1, minutes_after_start(0), line), (2, minutes_after_start(60), line)],
        ).count()
        == 2
    )
    merged_df = harness.run(
        submissions.practice_sessions, [(3, minutes_after_start(30), line)]
    )
    assert sorted_rows(merged_df) == [
        ("u1", minutes_after_start(0), minutes_after_start(60), 3, 3)
    ]


def test_trending_posts_uses_no_state_store_and_prunes_day_partitions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LOG_SCHEMA)
    minutes_per_week = 7 * 24 * 60
    harness.run(
        social.trending_posts,
        [
            (1, minutes_after_start(minutes_per_week), "like @a @b 1"),
            (2, minutes_after_start(-1), "like @a @b 2"),
        ],
    )
    corrupt_files(max((harness.folder / "hours").glob("day=*")))
    trending_df = harness.run(
        social.trending_posts, [(3, minutes_after_start(0), "like @a @b 2")]
    )
    assert (
        sorted_rows(trending_df.select("post_id", "event_count"))
        == [("1", 1)] * 6 + [("2", 1)] * 2 + [("2", 2)] * 5
    )
    assert not (harness.folder / "checkpoint" / "state").exists()


def test_medal_batch_prunes_entry_partitions_by_year(spark, tmp_path):
    entry_rows = [("A", "JUDO", "LIGHT", year, "PERU") for year in (2012, 2016, 2016)]
    entries_df = create_df(
        spark,
        entry_rows,
        "id string, sport string, event string, year int, country string",
    )
    harness = StreamHarness(spark, tmp_path, TABLE_SCHEMAS["medals"])

    def job(stream_df, folder):
        return medals.medal_standings(stream_df, entries_df, folder)

    harness.run(job, [("a", "judo", "light", 2012, "host", "gold")])
    corrupt_files(*(harness.folder / "entries").glob("bucket=2012_*"))
    assert sorted_rows(
        harness.run(job, [("a", "judo", "light", 2016, "host", "silver")])
    ) == [("JUDO", "PERU", 36, 1, 2, 0)]


def run_standings_job(spark, tmp_path, entry_rows, medal_rows):
    entries_df = create_df(
        spark,
        entry_rows,
        "id string, sport string, event string, year int, country string",
    )

    def job(stream_df, folder):
        return medals.medal_standings(stream_df, entries_df, folder)

    return sorted_rows(
        StreamHarness(spark, tmp_path, TABLE_SCHEMAS["medals"]).run(job, medal_rows)
    )


def test_entries_are_stored_without_a_shuffle(spark, tmp_path, monkeypatch):
    plans, original_append = [], AppendTable.append

    def spy_append(table, load, df):
        plans.append(get_executed_plan(df))
        return original_append(table, load, df)

    monkeypatch.setattr(AppendTable, "append", spy_append)
    entry_rows = [
        (f"A{number}", "JUDO", "LIGHT", 2012, "PERU") for number in [*range(20_000), 7]
    ]
    medal_rows = [("a7", "judo", "light", 2012, "host", "gold")]
    assert run_standings_job(spark, tmp_path, entry_rows, medal_rows) == [
        ("JUDO", "PERU", 40, 2, 0, 0)
    ]
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_hot_entries_are_deduplicated_preserving_join_semantics_for_duplicates_and_nulls(
    spark, tmp_path
):
    entry_counts = {
        ("HOT", "PERU"): 900,
        ("HOT", None): 100,
        (None, "PERU"): 500,
        ("TWICE", "MALI"): 2,
        ("ONCE", "OMAN"): 1,
    }
    entry_counts |= {(f"A{number}", "PERU"): 1 for number in range(4000)}
    entry_rows = [
        (athlete_id, "JUDO", "LIGHT", 2012, country)
        for athlete_id, country in Counter(entry_counts).elements()
    ]
    podium = [
        ("hot", "gold"),
        (None, "gold"),
        ("twice", "bronze"),
        ("twice", "bronze"),
        ("once", None),
    ]
    medal_rows = [
        (athlete_id, "judo", "light", 2012, "host", medal)
        for athlete_id, medal in podium
    ]
    assert run_standings_job(
        spark, tmp_path, [*entry_rows, (None,) * 5], [*medal_rows, (None,) * 6]
    ) == [
        ("JUDO", None, 2000, 100, 0, 0),
        ("JUDO", "MALI", 40, 0, 0, 4),
        ("JUDO", "OMAN", None, 0, 0, 0),
        ("JUDO", "PERU", 18_000, 900, 0, 0),
    ]
    assert (
        spark.read.parquet(str(tmp_path / "job" / "entries"))
        .filter("id = 'HOT'")
        .count()
        == 2
    )


def test_headerless_records_are_truncated_at_end_marker_per_kafka_partition(
    spark, tmp_path
):
    harness = StreamHarness(
        spark,
        tmp_path,
        StructType.fromDDL("topic string, partition int, offset bigint, value binary"),
    )

    def job(records_df, folder, **options):
        return archive_and_report(from_kafka_records(records_df), folder, **options)

    def build_record(partition, offset, upvotes):
        return "solution", partition, offset, f"solution u1 p s {upvotes}".encode()

    first_batch = [
        build_record(0, 0, 1),
        build_record(1, 0, 2),
        build_record(2, 0, 4),
        build_record(0, 2, 8),
        build_record(1, 2, 16),
        ("problem", 1, 0, None),
    ]
    assert ("best_contributor", None, "u1", 31) in sorted_rows(
        harness.run(job, first_batch)
    )
    harness.crash_before_commit()
    end_markers = [(topic, 0, 1, b"EOF") for topic in JudgeTopics()]
    assert sorted_rows(
        harness.run(
            job,
            [*end_markers, build_record(2, 0, 4), build_record(2, 5, 32)],
            every="1 second",
        ).drop("comp_id")
    ) == [
        ("archive", "competition/0", 1),
        ("archive", "problem/0", 1),
        ("archive", "problem/1", 1),
        ("archive", "solution/0", 3),
        ("archive", "solution/1", 2),
        ("archive", "solution/2", 2),
        ("best_contributor", "u1", 31 - 8 + 4 + 32),
    ]
    assert sorted_rows(
        read_rejected_messages(spark, f"{harness.folder}/problem_stats")
    ) == [("problem/1", 0, "null_payload", None)]
    assert json.loads(read_document(harness.folder / "user_stats" / "report"))[
        "best_contributor"
    ] == ["u1"]


def test_live_end_barrier_returns_once_every_topic_has_ended(spark, tmp_path):
    end_markers = [
        message
        for topic in JudgeTopics()
        for message in build_messages(topic, {1: "EOF"})
    ]
    status_df = StreamHarness(spark, tmp_path, MESSAGES_SCHEMA).run(
        topic_care.end_barrier, end_markers, every="1 second"
    )
    assert status_df.filter("complete").count() == 3


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_social_router_output_is_independent_of_batch_size(
    spark, tmp_path, files_per_batch
):
    like = "like @a @b 1"
    for rows in (
        [(1, None, like), (7, None, like)],
        [(5, None, like), (6, None, "EOF")],
        [(2, None, "EOF")],
    ):
        write_stream_file(tmp_path / "log", rows, LOG_SCHEMA)
        time.sleep(0.02)  # Files are processed in modification-time order.
    topic_store = FolderTopics(spark, f"{tmp_path}/topics")
    backlog_df = build_file_stream_reader(spark, LOG_SCHEMA, files_per_batch).parquet(
        f"{tmp_path}/log"
    )
    routers.route_social_log(backlog_df, topic_store, f"{tmp_path}/job")
    published_df = topic_store.read(SocialTopics()).select("seq", "topic")
    assert sorted_rows(published_df) == [
        (1, "all"),
        (1, "likes"),
        (2, "all"),
        (2, "comments"),
        (2, "likes"),
    ]


def test_window_state_uses_rocksdb_without_changing_session_conf(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LOG_SCHEMA)
    harness.run(
        submissions.hourly_verdicts,
        [(1, minutes_after_start(0), "problem u1 p c Easy s Passed C 1")],
    )
    assert (
        "RocksDBStateStoreProvider"
        in (harness.folder / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_social_router_publishes_nothing_after_known_end_marker(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LOG_SCHEMA)
    harness.run(
        routed_social_log,
        [(1, None, "follow @a"), (2, None, "EOF"), (3, None, "like @a @b 1")],
    )
    harness.run(routed_social_log, [(4, None, "like @a @b 1"), (5, None, "EOF")])
    published_df = FolderTopics(spark, f"{harness.folder}/topics").read(SocialTopics())
    assert sorted_rows(published_df.select("seq", "topic")) == [
        (1, "all"),
        (2, "all"),
        (2, "comments"),
        (2, "likes"),
    ]


def test_text_files_are_ingested_in_arrival_order(spark, tmp_path):
    input_dir = tmp_path / "text"
    log_path = str(tmp_path / "log")
    input_dir.mkdir()
    for name, content in {"b.txt": "first\r\nsecond\r\n", "a.txt": "third"}.items():
        (input_dir / name).write_bytes(content.encode())
        routers.collect_text_log(spark, str(input_dir), log_path, str(tmp_path / "job"))
    assert [row[1:] for row in sorted_rows(read_log(spark, log_path))] == [
        (None, "first"),
        (None, "second"),
        (None, "third"),
    ]


def test_cli_computes_owner_activity_from_social_text_file(spark, tmp_path, capsys):
    input_file = tmp_path / "events.txt"
    input_file.write_bytes(
        b'comment @a @b 1 "so nice " \r\nlike @a @b 1\r\nshare @a @b 1 @c @d @c \r\nEOF'
    )
    topic_args = ["--topics", f"{tmp_path}/topics"]
    main(
        [
            "collect-log",
            str(input_file),
            f"{tmp_path}/log",
            "--folder",
            f"{tmp_path}/collector",
        ]
    )
    for _ in ("first run", "restart after the end"):
        main(
            [
                "route-social",
                f"{tmp_path}/log",
                *topic_args,
                "--folder",
                f"{tmp_path}/router",
                "--every",
                "1 second",
            ]
        )
        main(
            [
                "owner-activity",
                *topic_args,
                "--folder",
                f"{tmp_path}/owners",
                "--every",
                "1 second",
            ]
        )
        assert "|@b|1|1|1|3|" in capsys.readouterr().out.replace(" ", "")

    published_df = read_topics(FolderTopics(spark, f"{tmp_path}/topics")).select(
        "topic", "seq", "message"
    )
    assert sorted_rows(published_df) == [
        ("all", 1, '["comment","@a","@b","1","so nice "]'),
        ("all", 2, '["like","@a","@b","1"]'),
        ("all", 3, '["share","@a","@b","1","@c @d @c"]'),
        ("all", 4, '"stop"'),
        ("comments", 1, '["@b","1","so nice "]'),
        ("comments", 4, '"stop"'),
        ("likes", 2, '["@b","1"]'),
        ("likes", 4, '"stop"'),
    ]


def test_live_consumer_started_before_producer_reports_when_all_topics_have_ended(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, LOG_SCHEMA)
    folder = tmp_path / "consumer"
    stream_df = FolderTopics(spark, f"{harness.folder}/topics").subscribe(JudgeTopics())
    with ThreadPoolExecutor(1) as pool:
        consumer = pool.submit(
            consumers.user_stats, stream_df, str(folder), every="200 milliseconds"
        )
        try:
            while not spark.streams.active and not consumer.done():
                time.sleep(0.1)
            harness.run(routed_judge_log, [(1, None, "solution u1 p s 2")])
            assert not consumer.done()
            harness.run(
                routed_judge_log,
                [
                    (2, None, "solution u1 p s 3"),
                    (3, None, "EOF"),
                    (4, None, "solution u2 p s 9"),
                ],
            )
            assert sorted_rows(consumer.result(timeout=120)) == [("u1", None, 5, True)]
        finally:
            for query in spark.streams.active:
                query.stop()
