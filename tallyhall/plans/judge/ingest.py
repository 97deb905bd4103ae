"""Ingest the raw log into typed tables and quarantine malformed lines.

Each ingest job reads the log once and writes one table with the partitions `outcome=accepted` and
`outcome=rejected`. A rerun overwrites that table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyhall.plans.judge.events import (
    COMPETITION,
    LEADERBOARD_RULE,
    PROBLEM,
    RATING_RULE,
    STATISTICS_RULE,
    UPVOTES_RULE,
    ValidationRule,
    parse_events,
)
from tallyhall.sources.tables import replace_table

ANALYSIS_RULES = (STATISTICS_RULE, LEADERBOARD_RULE, RATING_RULE, UPVOTES_RULE)

_PROBLEMS_RULE = ValidationRule("problems", {PROBLEM: 9})
_COMPETITIONS_RULE = ValidationRule("competitions", {COMPETITION: 10})
_SUBMISSION_COLUMNS = (
    "user_id",
    "problem_id",
    "category",
    "difficulty",
    "submission_id",
    "status",
    "language",
)


def ingest_problems(log: DataFrame, path: str) -> DataFrame:
    """Write and return the practice submissions. Non-numeric runtimes become null."""
    extra_tokens = (col("token_count") - _PROBLEMS_RULE.min_tokens[PROBLEM]).alias(
        "extra_tokens"
    )
    return _ingest(
        log,
        path,
        _PROBLEMS_RULE,
        ["runtime"],
        [*_SUBMISSION_COLUMNS, "runtime", extra_tokens],
    )


def ingest_competitions(log: DataFrame, path: str) -> DataFrame:
    """Write and return the contest submissions.

    Ratings accept any numeric runtime while points require an integer, so the table stores both.
    """
    numeric_fields = ["runtime", "whole_runtime", "time_taken"]
    return _ingest(
        log,
        path,
        _COMPETITIONS_RULE,
        numeric_fields,
        ["comp_id", *_SUBMISSION_COLUMNS, *numeric_fields],
    )


def ingest_solutions(log: DataFrame, path: str) -> DataFrame:
    """Write and return the upvotes of published solutions."""
    return _ingest(log, path, UPVOTES_RULE, [], ["user_id", "upvotes"])


def read_rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines rejected by an ingest job, with their rejection reasons."""
    schema = (
        "seq bigint, logged_at timestamp, reason string, line string, outcome string"
    )
    return (
        spark.read.schema(schema)
        .parquet(path)
        .filter(col("outcome") == "rejected")
        .drop("outcome")
    )


def _ingest(
    log: DataFrame,
    path: str,
    rule: ValidationRule,
    numeric_fields: Sequence[str],
    columns: Sequence[Column | str],
) -> DataFrame:
    is_rejected = col("reason").isNotNull()
    events = (
        parse_events(log, [rule], numeric_fields)
        .withColumn("reason", rule.fault())
        .select(
            "seq",
            "logged_at",
            *columns,
            "reason",
            when(is_rejected, col("line")).alias("line"),
            when(is_rejected, "rejected").otherwise("accepted").alias("outcome"),
        )
    )
    stored_events = replace_table(events, path, ["outcome"])
    return stored_events.filter(col("outcome") == "accepted").drop(
        "reason", "line", "outcome"
    )


def find_malformed_lines(
    log: DataFrame, rules: Sequence[ValidationRule] = ANALYSIS_RULES
) -> DataFrame:
    """Return one row per line and failed rule, since each analysis validates differently."""
    return find_rejections(parse_events(log, rules), rules)


def find_rejections(
    events: DataFrame, rules: Sequence[ValidationRule] = ANALYSIS_RULES
) -> DataFrame:
    """Validate already parsed lines and return one row per line and failed rule."""
    validation_results = [
        struct(lit(rule.name).alias("analysis"), rule.fault().alias("reason"))
        for rule in rules
    ]
    return events.select("seq", inline(array(*validation_results)), "line").filter(
        col("reason").isNotNull()
    )
