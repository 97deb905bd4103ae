"""Sketch-based queries must stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, format_string, when

from tallyhall.catalog import QUERIES
from tallyhall.functions.sketches import distinct_estimate, distinct_sketch
from tallyhall.plans.judge import estimates
from tallyhall.plans.judge.sql import LOG_CTES as JUDGE
from tallyhall.plans.social.sql import LOG_TABLES as SOCIAL
from tests.support import sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_users(scattered, data_dir):
    users_by_date = defaultdict(list)
    for logged_at, user in sorted_rows(
        run_sql(data_dir, f"{JUDGE} SELECT logged_at, user_id FROM submissions")
    ):
        if logged_at:
            users_by_date[logged_at.date()].append(user)

    def get_weekly_users(date):
        return {
            user
            for days_ago in range(7)
            for user in users_by_date.get(date - timedelta(days=days_ago), [])
        }

    assert sorted_rows(QUERIES["approx_active_users"](scattered, data_dir)) == [
        (
            date,
            len(users),
            approx_count(len(set(users))),
            approx_count(len(get_weekly_users(date))),
        )
        for date, users in sorted(users_by_date.items())
    ]


def test_owner_reach(scattered, data_dir):
    exact_sql = f"""{SOCIAL} SELECT owner, count(*), len(list_distinct(flatten(list([actor, owner] || listed)))) - 1
                FROM actions GROUP BY owner"""
    assert sorted_rows(QUERIES["approx_owner_reach"](scattered, data_dir)) == [
        (owner, event_count, approx_count(reach))
        for owner, event_count, reach in sorted_rows(run_sql(data_dir, exact_sql))
    ]


def test_high_cardinality_distinct_estimate_is_independent_of_duplicates_and_partitioning(
    spark,
):
    def estimate_cardinality(num_rows, num_partitions):
        handle = (col("id") % 200_000).cast("string")
        return (
            spark.range(0, num_rows, 1, num_partitions)
            .select(distinct_estimate(distinct_sketch(handle)))
            .first()[0]
        )

    assert (
        estimate_cardinality(200_000, 1)
        == estimate_cardinality(500_000, 7)
        == approx_count(200_000)
    )


def test_runtime_quantiles(scattered, data_dir):
    exact_sql = f"""{JUDGE} SELECT language, difficulty, list(runtime) FROM submissions
                WHERE status = 'Passed' AND runtime > 0 GROUP BY ALL"""
    estimated_rows = sorted_rows(
        QUERIES["approx_runtime_quantiles"](scattered, data_dir)
    )
    for row, (*group_key, runtimes) in zip(
        estimated_rows, sorted_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert row[:3] == (*group_key, len(runtimes))
        for quantile, value in zip(estimates.RUNTIME_QUANTILES.values(), row[3:]):
            assert value in runtimes
            assert (
                sum(runtime < value for runtime in runtimes)
                <= (quantile + 0.001) * len(runtimes) + 1
            )
            assert (
                sum(runtime <= value for runtime in runtimes)
                >= (quantile - 0.001) * len(runtimes) - 1
            )


def test_runtime_quantiles_when_input_exceeds_sketch_capacity(spark):
    num_rows = 300_000
    shuffled_ranks = col("id") * 7919 % num_rows + 1
    line = format_string("problem u p c Easy s Passed C %d", shuffled_ranks).alias(
        "line"
    )
    expected_quantiles = [
        pytest.approx(quantile * num_rows, abs=0.001 * num_rows)
        for quantile in (0.5, 0.9, 0.99)
    ]
    estimated_df = estimates.estimate_runtime_quantiles(
        spark.range(0, num_rows, numPartitions=5).select(line)
    )
    assert sorted_rows(estimated_df) == [("C", "Easy", num_rows, *expected_quantiles)]


def assert_heavy_hitters(result_df, users, problems):
    total = len(users)
    for dimension, counts in {
        "user": Counter(users),
        "problem": Counter(problems),
    }.items():
        estimated_counts = {
            item: estimate
            for row_dimension, item, estimate in sorted_rows(result_df)
            if row_dimension == dimension
        }
        assert {
            item for item, count in counts.items() if count >= 0.005 * total
        } <= set(estimated_counts)
        for item, estimate in estimated_counts.items():
            assert counts[item] >= 0.004 * total
            assert abs(estimate - counts[item]) <= 0.001 * total


def test_heavy_hitters(scattered, data_dir):
    submissions = sorted_rows(
        run_sql(data_dir, f"{JUDGE} SELECT user_id, problem_id FROM submissions")
    )
    assert_heavy_hitters(
        QUERIES["approx_heavy_hitters"](scattered, data_dir), *zip(*submissions)
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    user = (
        when(row_id % 200 == 0, "just_in")
        .when(row_id % 260 == 1, "just_out")
        .otherwise(row_id.cast("string"))
    )
    problem = when(row_id % 3 == 0, "hot").otherwise((row_id % 70_000).cast("string"))
    items_df = spark.range(0, 200_000, numPartitions=5).select(
        user.alias("user"), problem.alias("problem")
    )
    log_df = items_df.select(
        format_string("problem %s %s c Easy s Passed C 1", "user", "problem").alias(
            "line"
        )
    )
    assert_heavy_hitters(
        estimates.find_heavy_hitters(log_df), *zip(*sorted_rows(items_df))
    )
