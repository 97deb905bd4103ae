"""Ordered scan, top-k and join operators: correctness against brute force, and partition balance under key skew."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tallyhall.operators import joins
from tallyhall.operators.concurrency import run_concurrently
from tallyhall.operators.leaders import mark_extreme, top_k
from tallyhall.operators.ordered import (
    add_group_rank_stats,
    split_into_blocks,
    group_sum,
    running_max,
    running_sum,
    running_sum_and_peak,
    sort_into_blocks,
)
from tallyhall.scratch import materialize
from tests.support import get_executed_plan, create_df, sorted_rows, settings

SCHEMA = "team string, id int, score bigint"


@pytest.fixture(scope="module")
def scores():
    """Return skewed rows: about half are in one team, and about half of those tie. Null is a separate team."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot"] * 5 + [None, None, None, "a", "z"]),
            index,
            rng.choice([0, rng.randint(-9, 9)]),
        )
        for index in range(400)
    ]


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_scan_distributes_skewed_group_with_one_shuffle(spark):
    df = spark.range(40_000).withColumn(
        "team", when(col("id") % 10 > 0, -1).otherwise(col("id"))
    )
    scanned_df = (
        split_into_blocks(df, ["team"], "id").scan(total=running_sum(col("id"))).rows
    )
    assert largest_partition_share(materialize(scanned_df)) < 0.35
    assert (
        get_executed_plan(scanned_df)
        .partition("BroadcastExchange")[0]
        .count("Exchange")
        == 1
    )


@pytest.mark.parametrize("sampled", ["true", "false", "team = 'hot' AND id > 300"])
def test_running_sum_and_peak_is_independent_of_sampled_boundaries(
    spark, scores, sampled
):
    df = create_df(spark, scores, SCHEMA)
    expected = []
    for team in {team for team, _, _ in scores}:
        ids, values = zip(*[row[1:] for row in scores if row[0] == team])
        expected += zip(ids, accumulate(values), accumulate(accumulate(values), max))
    result_df = running_sum_and_peak(df, df.filter(sampled), "team", "id", "score")
    assert sorted_rows(result_df.select("id", "total", "peak")) == sorted(expected)


@pytest.mark.parametrize(
    ("session", "is_sorted"), [("spark", True), ("scattered", True), ("spark", False)]
)
def test_scans_match_sequential_aggregation_per_group(
    request, scores, session, is_sorted
):
    df = create_df(request.getfixturevalue(session), scores, SCHEMA)
    blocks = (
        sort_into_blocks(df, ["team"], ["id"])
        if is_sorted
        else split_into_blocks(df, ["team"], "id")
    )
    score = col("score")
    total = running_sum(score)
    scanned_df = blocks.scan(
        total=total,
        earlier=total.before(),
        peak=running_max(score),
        whole=group_sum(score),
    ).rows

    expected = set()
    for team in {row[0] for row in scores}:
        team_rows = [row for row in scores if row[0] == team]
        values = [row[2] for row in team_rows]
        rows_with_aggregates = zip(
            team_rows,
            accumulate(values),
            [None, *accumulate(values)],
            accumulate(values, max),
        )
        expected |= {
            (*row, *aggregates, sum(values))
            for row, *aggregates in rows_with_aggregates
        }
    assert set(sorted_rows(scanned_df)) == expected
    assert (blocks.block_count > 1) == (session == "scattered" or not is_sorted)


def test_sort_into_blocks_balances_skewed_group(scattered, scores):
    blocks = sort_into_blocks(
        create_df(scattered, scores, SCHEMA), ["team"], [desc("score"), "id"]
    )
    assert largest_partition_share(blocks.rows) < 0.3


@pytest.mark.parametrize("groups", [["team"], []])
def test_group_rank_stats_count_ties_across_blocks(scattered, scores, groups):
    expected = set()
    for row in scores:
        peers = [other[2] for other in scores if not groups or other[0] == row[0]]
        expected.add(
            (
                *row,
                sum(peer > row[2] for peer in peers),
                peers.count(row[2]),
                len(peers),
                max(peers),
            )
        )
    assert (
        set(
            sorted_rows(
                add_group_rank_stats(
                    create_df(scattered, scores, SCHEMA), groups, "score", "id"
                )
            )
        )
        == expected
    )


def test_top_k_matches_with_and_without_window_group_limit_pushdown(scattered, scores):
    def get_top_rows():
        return top_k(
            create_df(scattered, scores, SCHEMA), ["team"], [desc("score"), "id"], 7
        )

    pushdown_df = get_top_rows()
    assert "Partial" in get_executed_plan(pushdown_df)
    with settings(scattered, {"spark.sql.optimizer.windowGroupLimitThreshold": "5"}):
        assert sorted_rows(get_top_rows()) == sorted_rows(pushdown_df)
    hot_rows = sorted(
        (row for row in scores if row[0] == "hot"), key=lambda row: (-row[2], row[1])
    )
    assert set(sorted_rows(pushdown_df.filter("team = 'hot'"))) == {
        (*row, rank) for rank, row in enumerate(hot_rows[:7], 1)
    }


def test_mark_extreme_flags_ties_and_ignores_nulls(spark):
    df = create_df(
        spark, [("a", 1, -3), ("b", 2, -3), ("c", 3, -5), ("d", 4, None)], SCHEMA
    )
    assert [row[-1] for row in sorted_rows(mark_extreme(df, "best", "score"))] == [
        True,
        True,
        False,
        False,
    ]
    assert [
        row[-1] for row in sorted_rows(mark_extreme(df, "worst", "score", F.min))
    ] == [False, False, True, False]


def test_skew_join_splits_hot_key_unlike_plain_join(spark):
    facts_df = spark.range(0, 90_000, numPartitions=8).select(
        when(col("id") % 3 > 0, 0).otherwise(col("id")).alias("key"), "id"
    )
    totals_df = spark.range(90_000).groupBy((col("id") % 1000).alias("key")).count()
    low_skew_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_skew_threshold_conf):
        plain_join_df = (
            facts_df.join(totals_df, "key")
            .groupBy("key")
            .agg(F.sum(col("id") * col("count")))
        )
        skew_join_df = (
            joins.skew_join(facts_df, totals_df, ["key"])
            .groupBy("key")
            .agg(F.sum(col("id") * col("count")))
        )
        assert "skew=true" not in get_executed_plan(plain_join_df)
        assert "skew=true" in get_executed_plan(skew_join_df)
        assert sorted_rows(skew_join_df) == sorted_rows(plain_join_df)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.skew_join(
            spark.range(3), spark.range(3).select(col("id").cast("int")), ["id"]
        )


def test_fan_out_join_distributes_hot_key_across_partitions(spark, scores):
    left_df = create_df(spark, scores, SCHEMA)
    right_df = materialize(left_df.select("team", col("id").alias("other")))
    joined_df = joins.fan_out_join(left_df, right_df, ["team"], rows_per_shard=5)
    assert sorted_rows(joined_df) == sorted_rows(left_df.join(right_df, "team"))
    assert largest_partition_share(joined_df) < 0.5


@pytest.mark.parametrize("rows_per_shard", [5, 1000])
def test_repeated_join_matches_plain_join_with_and_without_salting(
    spark, scores, monkeypatch, rows_per_shard
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", rows_per_shard)
    df = materialize(create_df(spark, scores, SCHEMA))
    lookup_df = create_df(
        spark, [("hot", 1), ("a", 2), ("absent", 3)], "team string, value int"
    )
    with joins.repeated_join(df, "team") as join:
        assert sorted_rows(join(lookup_df)) == sorted_rows(df.join(lookup_df, "team"))
        assert (largest_partition_share(join(lookup_df)) < 0.5) == (rows_per_shard == 5)
        plan_above_cache_scan = get_executed_plan(join(lookup_df)).partition(
            "InMemoryTableScan"
        )[0]
        assert (
            "ShuffledHashJoin" in plan_above_cache_scan
            and "Exchange" not in plan_above_cache_scan
        )


def test_repeated_join_is_correct_after_cache_is_cleared(spark, scores, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 5)
    df = materialize(create_df(spark, scores, SCHEMA))
    lookup_df = create_df(spark, [("hot", 1)], "team string, value int")
    with joins.repeated_join(df, "team") as join:
        spark.catalog.clearCache()
        assert sorted_rows(join(lookup_df)) == sorted_rows(df.join(lookup_df, "team"))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 // 0)
