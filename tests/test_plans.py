"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tallyhall.catalog import QUERIES
from tallyhall.plans.judge import backfill, reports
from tallyhall.plans.judge.routing import JudgeTopics
from tallyhall.sources import json_documents
from tallyhall.sources.tables import read_table
from tallyhall.streaming.consumers import classify_messages
from tests.support import get_executed_plan, create_df, settings


@pytest.mark.parametrize("name", ["submission_points", "rating_delta"])
def test_scoring_runs_in_one_stage_and_tokenizes_each_line_once(spark, odd_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_dir))
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1
    assert "StringContains(line," in plan
    assert "logged_at" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "top_athlete_per_sport",
        "top_coaches_per_country",
        "top_fans_per_owner",
        "latest_comments",
    ],
)
def test_top_k_applies_window_group_limit_before_shuffle(spark, odd_dir, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "report", [reports.PROBLEM_STATS, reports.LEADERBOARD, reports.USER_STATS]
)
def test_consumer_codegen_stays_under_jit_method_size_limit(
    spark, odd_dir, capsys, report
):
    classify_messages(
        report, read_table(spark, odd_dir, "judge_messages"), JudgeTopics()
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_backfill_parser_codegen_stays_under_jit_method_size_limit(
    spark, odd_dir, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        backfill._parse_log(read_table(spark, odd_dir, "judge_log")).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_rankings_prune_unused_columns(spark, odd_dir):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(QUERIES["top_athlete_per_sport"](spark, odd_dir)),
    )
    columns = {
        column.partition(":")[0] for schema in schemas for column in schema.split(",")
    }
    assert columns == {"id", "name", "sport", "event", "year", "medal"}


def test_leaderboard_prunes_unused_rank_stats(scattered, odd_dir):
    plan = get_executed_plan(QUERIES["best_attempt_leaderboard"](scattered, odd_dir))
    assert "group_size" not in plan and "top_score" not in plan


def test_end_marker_truncation_and_fixed_section_join_avoid_shuffle(spark, odd_dir):
    items_df = create_df(
        spark,
        [("a", "x", 1), ("a", "y", 2)],
        "section string, name string, amount bigint",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_executed_plan(
            QUERIES["cut_at_end_marker"](spark, odd_dir)
        )
        outline = json_documents._build_outline(items_df, {"a": json_documents.MAP})
        plan = get_executed_plan(json_documents._render_member_lines(items_df, outline))
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}


def test_rating_history_reuses_materialized_running_sums(scattered, odd_dir):
    plan = get_executed_plan(QUERIES["rating_history"](scattered, odd_dir))
    assert not re.search(r"windowspecdefinition\([^)]*seq#", plan)


def test_cube_shuffles_users_only_after_aggregation_and_before_expansion(
    spark, odd_dir
):
    plan = get_executed_plan(QUERIES["submission_cube"](spark, odd_dir))
    plan_after_expand, plan_before_expand = re.split(
        "Expand|Generate explode", plan, maxsplit=1
    )
    assert not re.search(r"Exchange .*user_id", plan_after_expand)
    assert all(
        "HashAggregate" in child
        for child in re.findall(r"Exchange .*\n(.*)", plan_before_expand)
    )
