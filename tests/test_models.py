"""Model tests: accuracy on held-out data, data leakage, and output shape on edge-case rows.

The athletes, users and log lines that these tests build are synthetic.
"""

import random
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, regexp_replace, when

from tallyhall.catalog import QUERIES
from tallyhall.operators.recommending import recommend_items
from tallyhall.plans.judge import behaviour, predictions
from tallyhall.plans.judge.predictions import TRAINING_CUTOFF
from tallyhall.plans.judge.sql import LOG_CTES
from tallyhall.plans.medals import forecast
from tallyhall.plans.medals.entries import union_editions
from tallyhall.sources.schemas import GAMES_YEARS, LOG_SCHEMA, athlete_table
from tallyhall.sources.tables import read_editions, read_table
from tests.support import (
    roc_auc,
    create_df,
    create_log_df,
    minutes_after_start,
    sorted_rows,
    run_sql,
    write_tables,
)


def split_practice_at_cutoff(data_dir):
    query = (
        f"{LOG_CTES} SELECT seq, logged_at, user_id, problem_id, status FROM practice"
    )
    practice_pdf = run_sql(data_dir, query).to_pandas()
    return (
        practice_pdf[practice_pdf.logged_at < TRAINING_CUTOFF],
        practice_pdf[practice_pdf.logged_at >= TRAINING_CUTOFF],
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_medal_model_auc_on_held_out_games(spark, sample_dir):
    predictions_pdf = QUERIES["medal_chance_model"](spark, sample_dir).toPandas()
    assert roc_auc(predictions_pdf.medalled, predictions_pdf.probability) > 0.75


def test_medal_model_learns_that_lower_times_win_despite_outliers_and_missing_values(
    spark, tmp_path
):
    rng = random.Random(9)
    tables = {name: [] for name in ["medals", *map(athlete_table, GAMES_YEARS)]}
    for year, race in product(GAMES_YEARS, range(20)):
        for rank, time in enumerate(sorted(rng.uniform(10, 12) for _ in range(8))):
            athlete_id = f"a{year}-{race}-{rank}"
            followers = rng.choice([None, -1, 50, 2_000_000_000])
            personal_best = rng.choices([time, None, float("nan")], [20, 1, 1])[0]
            entry = (
                athlete_id,
                None,
                None,
                None,
                None,
                "run",
                None,
                followers,
                None,
                personal_best,
                str(race),
                None,
            )
            tables[athlete_table(year)].append(entry)
            if rank < 3:
                tables["medals"].append(
                    (athlete_id, "run", str(race), year, None, "gold")
                )
    predictions_pdf = QUERIES["medal_chance_model"](
        spark, write_tables(tmp_path, **tables)
    ).toPandas()
    assert roc_auc(predictions_pdf.medalled, predictions_pdf.probability) > 0.9


def test_medal_model_scores_edge_case_entries_without_label_leakage(spark, odd_dir):
    entries_df = union_editions(read_editions(spark, odd_dir))
    medals_df = QUERIES["medal_points"](spark, odd_dir)
    predicted = sorted_rows(
        forecast.predict_medal_probabilities(entries_df, medals_df, 2020)
    )
    assert [row[:3] for row in predicted] == sorted_rows(
        entries_df.where("year = 2020")
        .select("id", "sport", "event")
        .dropna()
        .distinct()
    )
    assert all(0 < row[4] < 1 for row in predicted)
    predicted_without_test_labels = sorted_rows(
        forecast.predict_medal_probabilities(
            entries_df, medals_df.where("year < 2020"), 2020
        )
    )
    assert [row[4] for row in predicted_without_test_labels] == pytest.approx(
        [row[4] for row in predicted]
    )


def test_pass_model_outperforms_base_rate_on_held_out_submissions(spark, sample_dir):
    predictions_pdf = QUERIES["pass_probability_model"](spark, sample_dir).toPandas()
    train_pdf, _ = split_practice_at_cutoff(sample_dir)
    assert roc_auc(predictions_pdf.passed, predictions_pdf.probability) > 0.7
    base_rate = (train_pdf.status == "Passed").mean()
    assert log_loss(predictions_pdf.passed, predictions_pdf.probability) < log_loss(
        predictions_pdf.passed, base_rate
    )


def test_pass_model_ranks_unseen_users_between_strong_and_weak_users(spark):
    rng = random.Random(10)
    pass_rates = {f"u{user}": 0.9 if user % 2 else 0.1 for user in range(20)}
    train_lines = [
        f"problem {user} p{problem} c Easy s {'Passed' if rng.random() < pass_rate else 'Failed'} C nan"
        for (user, pass_rate), problem in product(pass_rates.items(), range(30))
    ]
    test_lines = [
        f"problem {user} unseen new odd s TLE Zig 1"
        for user in ("u1", "newcomer", "u0")
    ]
    predictions_df = predictions.predict_pass_probabilities(
        create_log_df(spark, train_lines + test_lines),
        cutoff=minutes_after_start(len(train_lines) + 1),
    )
    strong_prob, unseen_prob, weak_prob = (
        probability for _, _, probability in sorted_rows(predictions_df)
    )
    assert strong_prob > 0.75 > unseen_prob > 0.25 > weak_prob


def test_pass_model_scores_edge_case_lines_without_label_leakage(spark, odd_dir):
    log_df = read_table(spark, odd_dir, "judge_log")
    predicted = sorted_rows(predictions.predict_pass_probabilities(log_df))
    _, test_pdf = split_practice_at_cutoff(odd_dir)
    assert [row[:2] for row in predicted] == sorted(
        zip(test_pdf.seq, test_pdf.status == "Passed")
    )
    masked_line = when(
        col("logged_at") >= TRAINING_CUTOFF, regexp_replace("line", "Passed", "Failed")
    )
    predicted_without_test_labels = sorted_rows(
        predictions.predict_pass_probabilities(
            log_df.withColumn("line", masked_line.otherwise(col("line")))
        )
    )
    assert [row[2] for row in predicted_without_test_labels] == pytest.approx(
        [row[2] for row in predicted]
    )


@pytest.mark.parametrize(
    ("cutoff", "expected"),
    [(minutes_after_start(0), 0.5), (minutes_after_start(3), 0.75)],
)
def test_pass_model_with_empty_or_single_class_training_set(spark, cutoff, expected):
    log_df = create_log_df(
        spark, [f"problem u{user} p c Easy s Passed C 1" for user in range(3)]
    )
    assert {
        row[2]
        for row in sorted_rows(predictions.predict_pass_probabilities(log_df, cutoff))
    } == {expected}


def get_validated_recommendations(spark, data_dir, train_pdf):
    """Validate and return each user's recommended problems.

    Each user must get ten unattempted problems (or all of them, if fewer remain), ranked by descending score.
    """
    recommendations = {user: [] for user in train_pdf.user_id}
    for user, *entry in sorted_rows(
        QUERIES["problem_recommendations"](spark, data_dir)
    ):
        recommendations[user].append(entry)
    for user, attempted in train_pdf.groupby("user_id").problem_id:
        unattempted, entries = (
            set(train_pdf.problem_id) - set(attempted),
            recommendations[user],
        )
        assert [rank for rank, _, _ in entries] == list(
            range(1, min(10, len(unattempted)) + 1)
        )
        assert len({problem for _, problem, _ in entries} & unattempted) == len(entries)
        assert entries == sorted(entries, key=lambda entry: -entry[2])
    return {
        user: {problem for _, problem, _ in entries}
        for user, entries in recommendations.items()
    }


def test_recommendations_outperform_popularity_baseline_on_held_out_submissions(
    spark, sample_dir
):
    train_pdf, test_pdf = split_practice_at_cutoff(sample_dir)
    user_counts = Counter(
        train_pdf.drop_duplicates(["user_id", "problem_id"]).problem_id
    )
    problems_by_popularity = sorted(
        user_counts, key=lambda problem: (-user_counts[problem], problem)
    )
    attempted_by_user = train_pdf.groupby("user_id").problem_id.agg(set)
    popularity_baseline = {
        user: set(
            [problem for problem in problems_by_popularity if problem not in attempted][
                :10
            ]
        )
        for user, attempted in attempted_by_user.items()
    }

    def count_users_with_hits(recommendations):
        return len(
            {
                user
                for user, problem in zip(test_pdf.user_id, test_pdf.problem_id)
                if problem in recommendations.get(user, ())
            }
        )

    assert count_users_with_hits(
        get_validated_recommendations(spark, sample_dir, train_pdf)
    ) > 1.3 * count_users_with_hits(popularity_baseline)


def test_recommendations_rank_same_course_problems_above_popular_problems(scattered):
    rng = random.Random(11)
    lines, held_out = [], {}
    for user in range(90):
        course = "popular" if user < 60 else f"niche{user % 2}"
        *attempted, held_out[f"u{user}"] = rng.sample(
            [f"{course}-{index}" for index in range(6)], 6
        )
        lines += [
            f"problem u{user} {problem} c Easy s Failed C 1"
            for problem in attempted * 2
        ]
    recommendations_df = predictions.recommend_problems(
        create_log_df(scattered, [*lines, "problem u0", ""]), count=1
    )
    assert (
        dict(sorted_rows(recommendations_df.select("user_id", "problem_id")))
        == held_out
    )


def test_recommendations_capture_long_range_cooccurrence(scattered):
    rng, lines = random.Random(12), []
    for user in range(200):
        filler_problems = [f"other{index}" for index in rng.sample(range(300), 10)]
        history = [f"start{user % 10}", *filler_problems, f"finish{user % 10}"]
        attempted = history[:-1] if user < 3 else history
        lines += [
            f"problem u{user} {problem} c Easy s Failed C 1" for problem in attempted
        ]
    recommendations_df = predictions.recommend_problems(create_log_df(scattered, lines))
    # The "finish" problems are about equally popular, so only co-occurrence with the "start" problem,
    # eleven attempts earlier, can identify the correct one.
    finish_problems_df = recommendations_df.where(
        "user_id IN ('u0', 'u1', 'u2') AND problem_id LIKE 'finish%'"
    )
    assert sorted_rows(finish_problems_df.select("user_id", "problem_id")) == [
        (f"u{user}", f"finish{user}") for user in range(3)
    ]


def test_recommendations_cover_all_item_blocks_and_exclude_seen_items(spark):
    interactions = {
        (user, item)
        for user in range(8)
        for item in range(7)
        if (user + item) % 3 or user == 0
    }
    recommendations_df = recommend_items(
        create_df(spark, interactions, "user_id int, item_id int"),
        count=5,
        rank=2,
        items_per_block=3,
    )
    unseen_pairs = [
        (user, item)
        for user in range(8)
        for item in range(7)
        if (user, item) not in interactions
    ]
    assert sorted_rows(recommendations_df.select("user_id", "item_id")) == unseen_pairs


def test_recommendations_when_few_unattempted_problems_remain(scattered, odd_dir):
    assert any(
        get_validated_recommendations(
            scattered, odd_dir, split_practice_at_cutoff(odd_dir)[0]
        ).values()
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_segments_are_compact_and_features_match_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    users_pdf = (
        QUERIES["user_segments"](spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    reference_sql = f"""{LOG_CTES} SELECT user_id, count(*) AS submissions, avg((status = 'Passed')::INT) AS pass_share,
                avg((difficulty = 'Hard')::INT) AS hard_share, avg(shift) AS contest_share
                FROM submissions GROUP BY ALL"""
    labels = users_pdf.pop("segment")
    pd.testing.assert_frame_equal(
        users_pdf,
        run_sql(data_dir, reference_sql).to_pandas().set_index("user_id").sort_index(),
    )

    features = users_pdf.assign(submissions=np.log(users_pdf.submissions))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(labels).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.95
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        < 0.5 * (features.values**2).sum()
    )


@pytest.mark.parametrize(
    "statuses", [["Passed"], ["Passed"] * 3, ["Passed", "Failed", "Failed"]]
)
def test_identical_users_share_segment_with_few_distinct_feature_vectors(
    spark, statuses
):
    log_df = create_log_df(
        spark,
        [
            f"problem u{user} p c Easy s {status} C 1"
            for user, status in enumerate(statuses)
        ],
    )
    segments = sorted_rows(
        behaviour.user_segments(log_df).select("pass_share", "segment").distinct()
    )
    assert (
        len(segments) == len({segment for _, segment in segments}) == len(set(statuses))
    )


def test_each_farming_pattern_is_flagged_without_false_positives(scattered):
    rng = random.Random(8)

    def generate_submissions(user, count, minute_fn=None, problem=None, runtime=None):
        return [
            (
                minutes_after_start(
                    minute_fn(index) if minute_fn else rng.uniform(0, 5000)
                ),
                f"competition c1 {user} p{problem or rng.randrange(200)} c Easy s "
                f"Passed C {runtime or rng.randint(200, 900)} 5",
            )
            for index in range(count)
        ]

    records = [
        *[
            record
            for user in range(40)
            for record in generate_submissions(f"u{user}", 80)
        ],
        *generate_submissions(
            "on_the_minute", 40, minute_fn=lambda index: rng.randrange(5000)
        ),
        *generate_submissions(
            "every_45_seconds", 40, minute_fn=lambda index: index * 0.75
        ),
        *generate_submissions("repeater", 80, problem=7),
        *generate_submissions("resending_client", 80, problem=7, runtime=500),
        *generate_submissions("too_fast", 20, runtime=2),
        *generate_submissions(
            "too_few_to_tell", 3, minute_fn=lambda index: index, problem=7, runtime=2
        ),
        *[(None, "problem untimed p1 c Easy s Failed C nan")] * 30,
        (minutes_after_start(1), "competition c1"),
    ]
    flagged_df = behaviour.find_suspicious_contestants(
        create_df(
            scattered,
            [(seq, *record) for seq, record in enumerate(records)],
            LOG_SCHEMA,
        )
    )
    assert dict(sorted_rows(flagged_df.select("user_id", "reasons"))) == {
        "on_the_minute": ["robotic_timing"],
        "every_45_seconds": ["robotic_timing"],
        "repeater": ["mass_resubmission"],
        "too_fast": ["implausible_runtimes"],
    }


def test_season_farming_accounts_cover_all_patterns_and_have_high_submission_counts(
    spark, sample_dir
):
    flagged_accounts = QUERIES["season_farming_accounts"](spark, sample_dir).collect()
    assert (
        len(
            {
                tuple(account.reasons)
                for account in flagged_accounts
                if len(account.reasons) == 1
            }
        )
        == 3
    )
    assert all(account.submissions > 50 for account in flagged_accounts)


@pytest.mark.parametrize(
    ("data", "least_inner_share"), [("sample_dir", 0.75), ("odd_dir", 0.5)]
)
def test_most_social_edges_are_intra_community(spark, request, data, least_inner_share):
    accounts_pdf = QUERIES["social_communities"](
        spark, request.getfixturevalue(data)
    ).toPandas()
    accounts_by_community = accounts_pdf.groupby("community").account
    assert accounts_pdf.account.is_unique
    assert (accounts_by_community.transform("min") == accounts_pdf.community).all()
    assert (
        accounts_by_community.transform("size") == accounts_pdf.community_size
    ).all()
    intra_community_share = np.average(
        accounts_pdf.inner_share, weights=accounts_pdf.ties
    )
    random_baseline = (
        (accounts_pdf.groupby("community").ties.sum() / accounts_pdf.ties.sum()) ** 2
    ).sum()
    assert intra_community_share > max(least_inner_share, random_baseline + 0.2)
