"""Medal standings, updated incrementally from a stream of medals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    concat_ws,
    lit,
    pmod,
    xxhash64,
)

from tallyhall import files
from tallyhall.plans.medals.awards import (
    TALLY_COLUMNS,
    add_up,
    tally_entries,
    score_medals,
)
from tallyhall.plans.medals.entries import ENTRY_KEY
from tallyhall.sources.stores import AppendTable, UpsertTable
from tallyhall.sources.tables import create_empty_table
from tallyhall.streaming.runner import run_stream

_STANDINGS_KEY = ("sport", "country")
_BUCKETS_PER_YEAR = 32

# A key is hot if it has more than 1 / _HOT_KEY_DIVISOR of all entries. A sketch of this size overcounts by less.
_HOT_KEY_DIVISOR = 1000
_SKETCH_CAPACITY = 4 * _HOT_KEY_DIVISOR


def medal_standings(
    raw_medals: DataFrame, entries: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Compute each country's medal tally per sport from a stream of medals and the athlete entries.

    The first run writes the entries to `<folder>/entries`, pruned to the required columns and bucketed
    by year and event. Each micro-batch then reads only the buckets for its own events, and uses the same
    join as the batch rankings.
    """
    spark = raw_medals.sparkSession
    entries_table = _get_or_create_entries_table(entries, f"{folder}/entries")

    def compute_tallies(medals: DataFrame, buckets: list[str]) -> DataFrame:
        tallies = tally_entries(entries_table.read(buckets), medals)
        return tallies.select(
            *_STANDINGS_KEY,
            *[(col(name) * col("copies")).alias(name) for name in TALLY_COLUMNS],
        )

    scored_medals = score_medals(raw_medals)
    schema = compute_tallies(create_empty_table(spark, scored_medals.schema), []).schema
    standings = UpsertTable(
        spark, f"{folder}/table", schema, lambda df: add_up(df, _STANDINGS_KEY)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (buckets,) = batch_df.agg(collect_set(_event_bucket())).first()
        standings.upsert(batch_id, compute_tallies(batch_df, buckets))

    run_stream(scored_medals, folder, process_batch, every)
    return standings.read()


def _event_bucket() -> Column:
    """Build the bucket key from year and event hash. An event's medals arrive together, so they share a bucket."""
    return concat_ws(
        "_", "year", pmod(xxhash64("sport", "event"), lit(_BUCKETS_PER_YEAR))
    )


def _get_or_create_entries_table(entries: DataFrame, path: str) -> AppendTable:
    """Return the bucketed entries table, creating it if needed.

    The write does not repartition, so a bucket has one file per input split of its year.
    """
    spark = entries.sparkSession
    bucketed_df = entries.select(
        *ENTRY_KEY,
        "country",
        lit(1).cast("long").alias("copies"),
        _event_bucket().alias("bucket"),
    )
    if not files.exists(spark, path):
        with files.staging_folder(spark, files.parent(spark, path)) as staging_path:
            AppendTable(spark, staging_path, bucketed_df.schema, "bucket").append(
                "all", _preaggregate_hot_keys(bucketed_df)
            )
            files.publish_if_absent(spark, staging_path, path)
    return AppendTable(spark, path, bucketed_df.schema, "bucket")


def _preaggregate_hot_keys(entries: DataFrame) -> DataFrame:
    """Sum `copies` for hot keys that would skew every join. Less frequent duplicates are not worth a shuffle.

    Hot keys are detected with a fixed-size sketch. The tallies are exact regardless of which keys it selects.
    """
    key_hash = xxhash64(*ENTRY_KEY)
    sketch = call_function(
        "approx_top_k", key_hash, lit(_HOT_KEY_DIVISOR), lit(_SKETCH_CAPACITY)
    )
    total, most_frequent = entries.agg(F.count("*"), sketch).first()
    is_hot_key = key_hash.isin(
        [
            value
            for value, count in most_frequent
            if count > max(1, total / _HOT_KEY_DIVISOR)
        ]
    )
    aggregated_df = (
        entries.filter(is_hot_key)
        .groupBy(*ENTRY_KEY, "country", "bucket")
        .agg(F.sum("copies").alias("copies"))
    )
    return entries.filter(~is_hot_key).unionByName(aggregated_df)
