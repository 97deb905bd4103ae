"""Join medals to the athletes and coaches who earned them.

An *award* is a medal joined to an athlete entry on id, sport, event and year. A *credit* is an award joined
to a coach on coach id and sport. Null keys never match, and duplicate keys cause join fan-out.

Throughout this package, `entries` come from `union_editions`, `medals` from
`score_medals` and `coaches` from `normalize_coaches`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyhall.functions.scoring import MEDAL_WEIGHTS, MedalWeights, medal_points
from tallyhall.operators.columns import uppercase_text
from tallyhall.operators.joins import skew_join
from tallyhall.plans.medals.entries import ENTRY_KEY

COACH_KEY = ("coach_id", "sport")

# Maps each podium medal to its count column.
MEDAL_COUNT_COLUMNS = {
    "GOLD": "gold_count",
    "SILVER": "silver_count",
    "BRONZE": "bronze_count",
}
TALLY_COLUMNS = ("total_points", *MEDAL_COUNT_COLUMNS.values())


def score_medals(
    raw_medals: DataFrame, weights: MedalWeights = MEDAL_WEIGHTS
) -> DataFrame:
    """Uppercase the medal rows and add `points` (null if no weight is defined) and `points_or_zero`."""
    medals = uppercase_text(raw_medals).withColumnRenamed("country", "host_country")
    scored = medals.withColumn(
        "points", medal_points(col("year"), col("medal"), weights)
    )
    return scored.withColumn("points_or_zero", coalesce("points", lit(0)))


def normalize_coaches(raw_coaches: DataFrame) -> DataFrame:
    """Uppercase the coach rows and rename their columns to avoid collisions with athlete columns."""
    return uppercase_text(raw_coaches).select(
        col("id").alias("coach_id"),
        "sport",
        col("name").alias("coach_name"),
        col("country").alias("coach_country"),
    )


def build_awards(entries: DataFrame, medals: DataFrame) -> DataFrame:
    """Join medals to entries, one row per award. `country` is the athlete's country, not the host's."""
    return skew_join(medals, entries, ENTRY_KEY).select(
        *ENTRY_KEY, "name", "country", "coach_id", "medal", "points"
    )


def coach_credits(
    entries: DataFrame, medals: DataFrame, coaches: DataFrame
) -> DataFrame:
    """Join awards to coaches, one row per credit. Coaches are only credited in sports they are listed for."""
    return skew_join(build_awards(entries, medals), coaches, COACH_KEY).select(
        "coach_id",
        "coach_name",
        col("id").alias("athlete_id"),
        "country",
        "sport",
        "event",
        "year",
        "medal",
        "points",
    )


def medal_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count gold, silver and bronze medals."""
    return [
        count_if(col("medal") == medal).alias(name)
        for medal, name in MEDAL_COUNT_COLUMNS.items()
    ]


def tally_entries(
    entries: DataFrame, medals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join entries to their total points and medal counts. Use `how="left"` to keep entries without medals.

    Medals are pre-aggregated by entry key. Sums over the result equal sums over the awards, but a key
    duplicated on both sides costs the sum of its row counts rather than their product.
    """
    medal_totals = medals.groupBy(*ENTRY_KEY).agg(
        F.sum("points").alias("total_points"), *medal_count_aggregates()
    )
    return skew_join(entries, medal_totals, ENTRY_KEY, how)


def tally_coach_credits(tallied_entries: DataFrame, coaches: DataFrame) -> DataFrame:
    """Sum credited points and medal counts per distinct coach row and athlete country."""
    coach_totals = add_up(tallied_entries, [*COACH_KEY, "country"])
    coach_row_counts = coaches.groupBy(*coaches.columns).agg(count("*").alias("copies"))
    coach_credits = skew_join(coach_totals, coach_row_counts, COACH_KEY)
    return coach_credits.withColumns(
        {name: col(name) * col("copies") for name in TALLY_COLUMNS}
    ).drop("copies")


def add_up(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the tally columns by `keys`. `total_points` stays null if all points in the group are null."""
    return tallies.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in TALLY_COLUMNS]
    )


def mark_medalled(entries: DataFrame, medals: DataFrame) -> DataFrame:
    """Add a `medalled` flag that is true for entries with a gold, silver or bronze medal."""
    medalled_keys = (
        medals.filter(col("medal").isin(*MEDAL_COUNT_COLUMNS))
        .select(*ENTRY_KEY)
        .distinct()
    )
    flagged_entries = skew_join(
        entries, medalled_keys.withColumn("medalled", lit(True)), ENTRY_KEY, "left"
    )
    return flagged_entries.fillna({"medalled": False})
