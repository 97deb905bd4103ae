"""Skill estimates adjusted for problem difficulty and opponent strength."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhall.functions.scoring import BASE_RATING
from tallyhall.operators.joins import repeated_join
from tallyhall.operators.ordered import add_group_rank_stats
from tallyhall.plans.judge.contests import build_leaderboard
from tallyhall.plans.judge.events import STATISTICS_RULE, parse_valid_events, is_pass
from tallyhall.scratch import materialize

# A game's performance rating is the opponent's rating plus this margin for a win, or minus it for a loss.
WIN_MARGIN = 400


def skill_adjusted_pass_rates(
    log: DataFrame, iterations: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Estimate each user's pass rate on an average problem, and each problem's for an average user.

    A practice outcome is modelled as the global mean plus a user effect and a problem effect, fitted by
    alternating least squares. Each effect is regularized toward zero by `shrinkage` pseudo-submissions.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    attempts = parse_valid_events(log, STATISTICS_RULE).groupBy("user_id", "problem_id")
    pair_counts = materialize(
        attempts.agg(count("*").alias("lines"), count_if(is_pass()).alias("passed"))
    )
    global_mean = pair_counts.select(F.sum("passed") / F.sum("lines")).first()[0] or 0.0

    def fit_effects(pairs_with_effect: DataFrame, key: str) -> DataFrame:
        residual = F.sum(col("passed") - col("lines") * (global_mean + col("effect")))
        effect = residual / (F.sum("lines") + shrinkage)
        return pairs_with_effect.groupBy(key).agg(
            F.sum("lines").alias("submissions"), effect.alias("effect")
        )

    def to_adjusted_rates(effects: DataFrame, kind: str) -> DataFrame:
        rate = (global_mean + col("effect")).alias("adjusted_rate")
        return effects.select(
            lit(kind).alias("kind"), col(f"{kind}_id").alias("id"), "submissions", rate
        )

    with repeated_join(pair_counts, "user_id") as join_on_user, repeated_join(
        pair_counts, "problem_id"
    ) as join_on_problem:
        pairs_with_problem_effect = pair_counts.withColumn("effect", lit(0.0))
        for _ in range(iterations):
            user_effects = materialize(
                fit_effects(pairs_with_problem_effect, "user_id")
            )
            problem_effects = fit_effects(join_on_user(user_effects), "problem_id")
            pairs_with_problem_effect = join_on_problem(problem_effects)
        return to_adjusted_rates(user_effects, "user").unionByName(
            to_adjusted_rates(materialize(problem_effects), "problem")
        )


def opponent_adjusted_rating(log: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute performance ratings, treating each competition as a round-robin between its users.

    The user with more points wins each game. A user's new rating is their mean game performance,
    including one pseudo-game at the base rating. Pairs are never enumerated: wins and losses are derived
    from the leaderboard, and the opponents' ratings sum to the competition's total minus the user's own.
    """
    rank_stats = add_group_rank_stats(
        build_leaderboard(log), ["comp_id"], "points", "user_id"
    )
    entries = materialize(
        rank_stats.filter(col("group_size") > 1).select(
            "comp_id",
            "user_id",
            (col("group_size") - 1).alias("games"),
            (col("group_size") - col("higher") - col("equal")).alias("wins"),
            col("higher").alias("losses"),
        )
    )
    game_totals = [F.sum(name).alias(name) for name in ("games", "wins", "losses")]
    performance_sum = F.sum("field_rating") + WIN_MARGIN * (
        F.sum("wins") - F.sum("losses")
    )
    new_rating = ((BASE_RATING + performance_sum) / (F.sum("games") + 1)).alias(
        "rating"
    )
    comp_count = count("comp_id").alias("competitions")

    users = entries.groupBy("user_id").agg(
        *game_totals, comp_count, lit(float(BASE_RATING)).alias("rating")
    )
    with repeated_join(entries, "user_id") as join_on_user, repeated_join(
        entries, "comp_id"
    ) as join_on_comp:
        for _ in range(iterations):
            rated_entries = join_on_user(users.select("user_id", "rating"))
            entries_with_totals = join_on_comp(
                rated_entries.groupBy("comp_id").agg(
                    F.sum("rating").alias("field_rating")
                )
            )
            # Subtract each user's own rating from the competition totals with one offset row, avoiding a join.
            own_rating_offsets = users.select(
                "user_id", (-col("competitions") * col("rating")).alias("field_rating")
            )
            opponent_ratings = entries_with_totals.unionByName(
                own_rating_offsets, allowMissingColumns=True
            )
            users = materialize(
                opponent_ratings.groupBy("user_id").agg(
                    *game_totals, comp_count, new_rating
                )
            )
    return users.drop("competitions")
