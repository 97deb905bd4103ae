"""Definitions of the site's three reports, shared by the streaming consumers and the backfill."""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rank, row_number, stack, try_sum, when

from tallyhall.functions.scoring import rating
from tallyhall.functions.sums import WIDE_INTEGER, fixed_point
from tallyhall.functions.text import is_bare_end_marker, starts_with_end_marker
from tallyhall.operators.leaders import mark_extreme
from tallyhall.plans.judge import events
from tallyhall.plans.judge.events import RATING_RULE, UPVOTES_RULE, ValidationRule
from tallyhall.plans.judge.routing import JudgeTopics
from tallyhall.scratch import materialize
from tallyhall.sources.json_documents import LIST, MAP, write_document

# Keys used in the JSON reports.
MOST_USED_LANGUAGE = "most_used_language"
MOST_DIFFICULT_CATEGORY = "most_difficult_category"
BEST_CONTRIBUTOR = "best_contributor"
USER_RATING = "user_elo_rating"


@dataclass(frozen=True)
class Report:
    """Definition of a report computed from the messages before each topic's end marker.

    Lines that pass any of the `rules` are grouped by `keys`, and their `measures` are summed.
    `summarize` converts the totals to the result table, and `items` converts that table to the rows of the
    JSON document. `sections` is passed to `write_document`.
    """

    name: str
    rules: tuple[ValidationRule, ...]
    is_end: Callable[[Column], Column]
    keys: tuple[str, ...]
    measures: Callable[[], dict[str, Column]]
    summarize: Callable[[DataFrame], DataFrame]
    items: Callable[[DataFrame], DataFrame]
    sections: Mapping[str, str] | None

    def counts(self) -> Column:
        """Return a predicate matching parsed lines that pass at least one validation rule."""
        return reduce(operator.or_, [rule.accepts() for rule in self.rules])

    def totals(self, lines: DataFrame) -> DataFrame:
        """Parse and aggregate a full batch of lines, without truncating at end markers."""
        return self.add_up(events.parse_events(lines, self.rules))

    def add_up(self, parsed_events: DataFrame) -> DataFrame:
        """Filter parsed events to valid rows and sum their measures by key."""
        aggregates = [
            try_sum(measure).alias(name) for name, measure in self.measures().items()
        ]
        return parsed_events.filter(self.counts()).groupBy(*self.keys).agg(*aggregates)

    def publish(self, totals: DataFrame, folder: str) -> DataFrame:
        """Write the JSON document to `<folder>/report` and return the summary table."""
        summary = self.summarize(totals)
        write_document(self.items(summary), f"{folder}/report", self.sections)
        return summary


def _indicator(condition: Column) -> Column:
    return condition.cast("long")


def _to_section_items(
    rows: DataFrame, section: Column, name: str, amount_col: str
) -> DataFrame:
    return rows.select(
        section.alias("section"),
        col(name).alias("name"),
        col(amount_col).alias("amount"),
    )


def _summarize_problem_stats(totals: DataFrame) -> DataFrame:
    """Return the most used languages and hardest categories, including ties.

    Spark applies the rank limit within each task before the shuffle, so the windows only process top-ranked rows.
    """
    unpivoted_names = stack(
        lit(2),
        lit(MOST_USED_LANGUAGE),
        "language",
        lit(MOST_DIFFICULT_CATEGORY),
        "category",
    )
    submissions = col("submissions")
    passed = col("passed")
    sort_key = when(col("measure") == MOST_USED_LANGUAGE, -submissions).otherwise(
        passed / submissions
    )
    measure_window = Window.partitionBy("measure")
    return materialize(
        totals.select(unpivoted_names.alias("measure", "name"), submissions, passed)
        .groupBy("measure", "name")
        .agg(F.sum(submissions).alias("submissions"), F.sum(passed).alias("passed"))
        .withColumn("rank", rank().over(measure_window.orderBy(sort_key)))
        .filter(col("rank") == 1)
        .withColumn("list_position", row_number().over(measure_window.orderBy("name")))
        .select("measure", "name", "list_position", submissions, passed)
    )


def _user_measures() -> dict[str, Column]:
    return {
        "rated": _indicator(RATING_RULE.accepts()),
        "rating_change": when(
            RATING_RULE.accepts(), fixed_point(events.rating_delta_column())
        ),
        "solutions": _indicator(UPVOTES_RULE.accepts()),
        "upvote_sum": col("upvotes").cast(WIDE_INTEGER),
    }


def _compute_user_standings(totals: DataFrame) -> DataFrame:
    users = totals.select(
        "user_id",
        when(col("rated") > 0, rating(col("rating_change"))).alias("rating"),
        when(col("solutions") > 0, col("upvote_sum").try_cast("long")).alias("upvotes"),
    )
    return mark_extreme(users, BEST_CONTRIBUTOR, "upvotes")


def _summarize_user_stats(users: DataFrame) -> DataFrame:
    top_contributors = _to_section_items(
        users.filter(BEST_CONTRIBUTOR), lit(BEST_CONTRIBUTOR), "user_id", "upvotes"
    )
    return top_contributors.unionByName(
        _to_section_items(
            users.filter(col("rating").isNotNull()),
            lit(USER_RATING),
            "user_id",
            "rating",
        )
    )


# Most used languages and hardest categories for practice submissions, including ties.
PROBLEM_STATS = Report(
    name="problem_stats",
    rules=(events.STATISTICS_RULE,),
    is_end=is_bare_end_marker,
    keys=("language", "category"),
    measures=lambda: {
        "submissions": _indicator(lit(True)),
        "passed": _indicator(events.is_pass()),
    },
    summarize=_summarize_problem_stats,
    items=lambda summary: _to_section_items(
        summary, col("measure"), "name", "submissions"
    ),
    sections={MOST_USED_LANGUAGE: LIST, MOST_DIFFICULT_CATEGORY: LIST},
)

# Total points per competition and user.
LEADERBOARD = Report(
    name="leaderboard",
    rules=(events.LEADERBOARD_RULE,),
    is_end=is_bare_end_marker,
    keys=("comp_id", "user_id"),
    measures=lambda: {"points": events.points_column().cast(WIDE_INTEGER)},
    summarize=lambda totals: totals.select(
        "comp_id", "user_id", col("points").try_cast("long")
    ),
    items=lambda summary: _to_section_items(
        summary, col("comp_id"), "user_id", "points"
    ),
    sections=None,
)

# Each user's rating, and the contributors tied for the most upvotes.
USER_STATS = Report(
    name="user_stats",
    rules=(RATING_RULE, UPVOTES_RULE),
    is_end=starts_with_end_marker,
    keys=("user_id",),
    measures=_user_measures,
    summarize=_compute_user_standings,
    items=_summarize_user_stats,
    sections={BEST_CONTRIBUTOR: LIST, USER_RATING: MAP},
)


def get_subscriptions(topics: JudgeTopics) -> list[tuple[Report, list[str]]]:
    """Return each report paired with its source topics."""
    return [
        (PROBLEM_STATS, [topics.problem]),
        (LEADERBOARD, [topics.competition]),
        (USER_STATS, list(topics)),
    ]


def union_summaries(
    problem_stats: DataFrame, leaderboard: DataFrame, user_stats: DataFrame
) -> DataFrame:
    """Union the three summaries into one table of `section`, `comp_id` (leaderboard only), `name` and `amount`."""
    leaderboard_items = LEADERBOARD.items(leaderboard).withColumnRenamed(
        "section", "comp_id"
    )
    stats_items = PROBLEM_STATS.items(problem_stats).unionByName(
        USER_STATS.items(user_stats)
    )
    return leaderboard_items.select(
        lit(LEADERBOARD.name).alias("section"), "*"
    ).unionByName(stats_items, allowMissingColumns=True)
