"""Tables maintained incrementally by upserting each new batch of the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, try_sum, when
from pyspark.sql.types import StructType

from tallyhall.functions.scoring import rating
from tallyhall.functions.sums import FIXED_POINT, WIDE_INTEGER, fixed_point
from tallyhall.plans.judge.events import (
    LEADERBOARD_RULE,
    RATING_RULE,
    SUBMISSIONS_RULE,
    UPVOTES_RULE,
    parse_valid_events,
    parse_events,
    rating_delta_column,
    points_column,
)
from tallyhall.sources.stores import UpsertTable

_TOTALS_SCHEMA = (
    f"user_id string, rating_change {FIXED_POINT}, contest_points {WIDE_INTEGER}, upvotes {WIDE_INTEGER}, "
    "last_seq bigint"
)
_VERDICTS_SCHEMA = (
    "kind string, submission_id string, user_id string, problem_id string, status string, "
    "first_seq bigint, last_seq bigint, rejudged boolean"
)


def split_seq_ranges(log: DataFrame, num_ranges: int) -> list[tuple[int, int]]:
    """Split the log's `seq` span into at most `num_ranges` contiguous, inclusive ranges."""
    min_seq, max_seq = log.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return []
    starts = sorted(
        {
            min_seq + (max_seq - min_seq + 1) * index // num_ranges
            for index in range(num_ranges)
        }
    )
    return list(zip(starts, [*[start - 1 for start in starts[1:]], max_seq]))


class UserTotals:
    """Each user's rating, contest points and upvotes. Sums are stored exactly and truncated only on read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(
            spark, path, StructType.fromDDL(_TOTALS_SCHEMA), self._add_up
        )

    def merge(self, log: DataFrame, first_seq: int, last_seq: int) -> None:
        """Merge the lines from `first_seq` to `last_seq` inclusive, all of which must already be in the log.

        The table tracks merged ranges and skips their lines, so batches may arrive out of order,
        overlap or be replayed.
        """
        batch = log.filter(col("seq").between(first_seq, last_seq))
        for batch_id in self._table.loads():
            merged_start, merged_end = map(int, batch_id.split("_"))
            if merged_start <= last_seq and first_seq <= merged_end:
                batch = batch.filter(~col("seq").between(merged_start, merged_end))
        events = parse_events(batch, [RATING_RULE, LEADERBOARD_RULE, UPVOTES_RULE])
        changes = events.filter(
            RATING_RULE.accepts() | LEADERBOARD_RULE.accepts() | UPVOTES_RULE.accepts()
        ).select(
            "user_id",
            when(RATING_RULE.accepts(), rating_delta_column()).alias("delta"),
            when(LEADERBOARD_RULE.accepts(), points_column()).alias("contest_points"),
            "upvotes",
            col("seq").alias("last_seq"),
        )
        self._table.upsert(
            f"{first_seq}_{last_seq}",
            changes.withColumn("rating_change", fixed_point(col("delta"))),
        )

    def read(self) -> DataFrame:
        """Return one row per user. A metric is null if the user has no events for it."""
        return self._table.read().select(
            "user_id",
            rating(col("rating_change")).alias("rating"),
            col("contest_points").try_cast("long"),
            col("upvotes").try_cast("long"),
            "last_seq",
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        sums = [
            try_sum(name).alias(name)
            for name in ("rating_change", "contest_points", "upvotes")
        ]
        return df.groupBy("user_id").agg(*sums, F.max("last_seq").alias("last_seq"))


class LatestVerdicts:
    """The latest verdict for each submission, deduplicated across resent lines and rejudges."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(
            spark, path, StructType.fromDDL(_VERDICTS_SCHEMA), self._keep_latest
        )

    def merge(self, batch_id: str, batch: DataFrame) -> None:
        """Upsert a batch of log lines, keeping the verdict with the highest `seq` regardless of batch order."""
        seq = col("seq")
        events = parse_valid_events(batch, SUBMISSIONS_RULE)
        self._table.upsert(
            batch_id,
            events.withColumns(
                {"first_seq": seq, "last_seq": seq, "rejudged": lit(False)}
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per kind and submission id. `rejudged` is true if it has had multiple distinct statuses."""
        return self._table.read()

    @staticmethod
    def _keep_latest(df: DataFrame) -> DataFrame:
        return df.groupBy("kind", "submission_id").agg(
            *[
                max_by(name, "last_seq").alias(name)
                for name in ("user_id", "problem_id", "status")
            ],
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            (bool_or("rejudged") | (F.min("status") != F.max("status"))).alias(
                "rejudged"
            ),
        )
