"""Scoring rules for medals, contest submissions and user ratings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, try_divide, when

MedalWeights = Mapping[int, Mapping[str, int]]

# Points for each medal, by the year of the games.
MEDAL_WEIGHTS: MedalWeights = {
    2012: {"GOLD": 20, "SILVER": 15, "BRONZE": 10},
    2016: {"GOLD": 12, "SILVER": 8, "BRONZE": 6},
    2020: {"GOLD": 15, "SILVER": 12, "BRONZE": 7},
}

# Contest points: status and difficulty weights, and the per-minute penalty deducted from the bonus.
CONTEST_STATUS_WEIGHTS = {"Passed": 100.0, "TLE": 20.0}
CONTEST_DIFFICULTY_WEIGHTS = {"Easy": 1.0, "Medium": 2.0, "Hard": 3.0}
PENALTY_PER_MINUTE = 0.25

# Ratings: status and difficulty weights, the scale factor for changes, and a new user's initial rating.
RATING_STATUS_WEIGHTS = {"Passed": 1.0, "TLE": 0.2, "Failed": -0.3}
RATING_DIFFICULTY_WEIGHTS = {"Easy": 0.3, "Medium": 0.7, "Hard": 1.0}
RATING_SCALE = 32.0
BASE_RATING = 1200

# Contest points and ratings both include a speed bonus of SPEED_MILLIS / runtime.
SPEED_MILLIS = 10000.0


def lookup(
    key: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up `key` in `mapping` using a single CASE expression."""
    case_expr = None
    for candidate, value in mapping.items():
        case_expr = (F if case_expr is None else case_expr).when(
            key == candidate, value
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def medal_points(
    year: Column, medal: Column, weights: MedalWeights = MEDAL_WEIGHTS
) -> Column:
    """Return the points for an uppercase medal name, or null for an unknown year or medal."""
    return lookup(
        year,
        {games_year: lookup(medal, points) for games_year, points in weights.items()},
    ).cast("int")


def contest_points(
    status: Column, difficulty: Column, runtime: Column, time_taken: Column
) -> Column:
    """Compute a contest submission's points: its weight times a bonus of at least 1, truncated.

    Do not reorder the floating-point operations: truncation can turn a last-bit rounding
    difference into a whole point.
    """
    weight = lookup(status, CONTEST_STATUS_WEIGHTS, 0.0) * lookup(
        difficulty, CONTEST_DIFFICULTY_WEIGHTS, 0.0
    )
    speed_bonus = when(runtime > 0, try_divide(lit(SPEED_MILLIS), runtime)).otherwise(
        0.0
    )
    bonus = greatest((1.0 + speed_bonus) - PENALTY_PER_MINUTE * time_taken, lit(1.0))
    return (weight * bonus).try_cast("long")


def rating_change(status: Column, difficulty: Column, runtime: Column) -> Column:
    """Compute a submission's rating change. The speed bonus applies to every status, including failures."""
    weight = lookup(status, RATING_STATUS_WEIGHTS, 0.0) * lookup(
        difficulty, RATING_DIFFICULTY_WEIGHTS, 0.0
    )
    return RATING_SCALE * weight + try_divide(lit(SPEED_MILLIS), runtime)


def rating(total_change: Column, base_rating: int = BASE_RATING) -> Column:
    """Add a fixed-point sum of rating changes to the base rating and truncate toward zero.

    The total is rounded to six decimal places first, so 1499.9999999999998 becomes 1500.
    """
    return F.round(total_change + base_rating, 6).try_cast("long")
