"""Data quality checks for input errors that cause medals to be dropped or double-counted in rankings."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tallyhall.functions.text import strip
from tallyhall.operators.columns import uppercase_text
from tallyhall.operators.joins import skew_join
from tallyhall.plans.medals.awards import (
    COACH_KEY,
    MEDAL_COUNT_COLUMNS,
    medal_count_aggregates,
)
from tallyhall.plans.medals.entries import ENTRY_KEY
from tallyhall.sources.schemas import athlete_table


def check_inputs(
    editions: Mapping[int, DataFrame], raw_medals: DataFrame, raw_coaches: DataFrame
) -> DataFrame:
    """Run `check_keys` on each raw input table and return one row per table."""
    checks = [
        *[
            check_keys(df, athlete_table(year), ["id", "sport", "event"])
            for year, df in editions.items()
        ],
        check_keys(raw_medals, "medals", ENTRY_KEY),
        check_keys(raw_coaches, "coaches", ["id", "sport"]),
    ]
    return reduce(DataFrame.unionByName, checks)


def check_keys(df: DataFrame, table_name: str, key_columns: Sequence[str]) -> DataFrame:
    """Count a table's rows, null keys, whitespace-padded keys, duplicate keys and duplicate rows, ignoring case."""
    string_keys = [
        name
        for name, data_type in df.dtypes
        if name in key_columns and data_type == "string"
    ]
    has_null = reduce(operator.or_, [col(name).isNull() for name in key_columns])
    is_padded = reduce(
        operator.or_,
        [col(name) != strip(col(name)) for name in string_keys],
        lit(False),
    )
    row_count = col("row_count")

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0))

    key_counts = (
        uppercase_text(df)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_columns)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
    )
    return key_counts.agg(
        lit(table_name).alias("table_name"),
        sum_or_zero(row_count).alias("total_rows"),
        sum_or_zero(when(has_null, row_count)).alias("null_key_rows"),
        sum_or_zero(when(is_padded, row_count)).alias("padded_key_rows"),
        count_if(~has_null & (row_count > 1)).alias("repeated_keys"),
        sum_or_zero(row_count - col("distinct_rows")).alias("surplus_rows"),
    )


def uncredited_medals(
    entries: DataFrame, medals: DataFrame, coaches: DataFrame
) -> DataFrame:
    """Return the medal rows that are not credited to any coach, with the reason.

    The reason is `no_entry` if the medal matches no entry, `no_coach` if no matching entry references a
    known coach, and otherwise `other_sport`: the coach is known, but not listed for this sport.
    """
    known_coaches = coaches.select("coach_id").distinct().withColumn("known", lit(True))
    coach_sports = coaches.select(*COACH_KEY).distinct().withColumn("listed", lit(True))
    entry_coaches = skew_join(
        entries.select(*ENTRY_KEY, "coach_id"), known_coaches, ["coach_id"], "left"
    )
    match_flags = (
        skew_join(entry_coaches, coach_sports, COACH_KEY, "left")
        .groupBy(*ENTRY_KEY)
        .agg(
            (F.count("known") > 0).alias("known"),
            (F.count("listed") > 0).alias("listed"),
        )
    )
    reason = (
        when(col("known").isNull(), "no_entry")
        .when(~col("known"), "no_coach")
        .when(~col("listed"), "other_sport")
    )
    medals_with_reason = skew_join(medals, match_flags, ENTRY_KEY, "left").select(
        *ENTRY_KEY, "medal", reason.alias("reason")
    )
    return medals_with_reason.filter(col("reason").isNotNull())


def suggest_key_repairs(entries: DataFrame, medals: DataFrame) -> DataFrame:
    """Suggest an entry key for each unmatched medal key, along with the points affected.

    An entry is a candidate if it matches on year, trimmed id and trimmed event. Only keys with exactly one
    candidate are returned. `flaw` is `padding`, or `sport` if the sport is also wrong or missing.
    """
    trimmed_keys = {"bare_id": strip(col("id")), "bare_event": strip(col("event"))}
    original_key = struct("id", "sport", "event")
    unique_candidates = (
        entries.dropna(subset=list(ENTRY_KEY))
        .withColumns(trimmed_keys)
        .groupBy(*trimmed_keys, "year")
        .agg(
            when(F.min(original_key) == F.max(original_key), F.min(original_key)).alias(
                "entry"
            )
        )
        .filter(col("entry").isNotNull())
    )
    medal_totals = medals.groupBy(*ENTRY_KEY).agg(
        F.count("*").alias("medals"), F.sum("points_or_zero").alias("points")
    )
    unmatched = medal_totals.join(
        entries.select(*ENTRY_KEY).distinct(), list(ENTRY_KEY), "anti"
    ).withColumns(trimmed_keys)
    mismatch_type = when(
        strip(col("sport")) == strip(col("entry.sport")), "padding"
    ).otherwise("sport")
    suggested_key = [
        col("entry")[name].alias(f"entry_{name}") for name in ("id", "sport", "event")
    ]
    return skew_join(unmatched, unique_candidates, [*trimmed_keys, "year"]).select(
        *medal_totals.columns, mismatch_type.alias("flaw"), *suggested_key
    )


def irregular_podiums(medals: DataFrame) -> DataFrame:
    """Return events whose medals are not exactly one gold, one silver and one bronze for three distinct athletes."""
    event_key = ["year", "sport", "event"]
    other_count = F.count("*") - count_if(col("medal").isin(*MEDAL_COUNT_COLUMNS))
    medal_counts = (
        medals.dropna(subset=event_key)
        .groupBy(*event_key)
        .agg(
            *medal_count_aggregates(),
            other_count.alias("other_count"),
            count_distinct("id").alias("athletes"),
        )
    )
    expected_counts = {
        **dict.fromkeys(MEDAL_COUNT_COLUMNS.values(), 1),
        "other_count": 0,
        "athletes": len(MEDAL_COUNT_COLUMNS),
    }
    return medal_counts.filter(
        reduce(
            operator.or_,
            [col(name) != count for name, count in expected_counts.items()],
        )
    )
