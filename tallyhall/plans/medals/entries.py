"""Union the yearly athlete entry tables and maintain the persisted tables derived from them."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyhall.operators.columns import uppercase_text
from tallyhall.operators.concurrency import run_concurrently
from tallyhall.sources.csv import read_csv
from tallyhall.sources.schemas import ATHLETE_ENTRIES_SCHEMA
from tallyhall.sources.stores import UpsertTable
from tallyhall.sources.tables import replace_table

ENTRY_KEY = ("id", "sport", "event", "year")

_MASTER_ATTRIBUTES = ("name", "country", "sport", "coach_id")
_MASTER_SCHEMA = "id string, name string, country string, sport string, coach_id string, first_year int, last_year int"


def union_editions(editions: Mapping[int, DataFrame]) -> DataFrame:
    """Union the yearly entries into one uppercased DataFrame with a `year` column. Duplicates are kept."""
    yearly_entries = [
        uppercase_text(entries).withColumn("year", lit(year))
        for year, entries in editions.items()
    ]
    return reduce(DataFrame.unionByName, yearly_entries)


def load_editions(
    spark: SparkSession,
    csv_paths: Mapping[int, str],
    table_path: str,
    multiline: bool = True,
) -> DataFrame:
    """Load the given years' CSV exports into the entries table and return the full table.

    Reloading a year overwrites its partition. Other partitions are left unchanged.
    """

    def load_partition(year: int) -> None:
        entries = read_csv(
            spark,
            csv_paths[year],
            ATHLETE_ENTRIES_SCHEMA,
            ["id", "sport", "event"],
            multiline,
        )
        replace_table(uppercase_text(entries), f"{table_path}/year={year}")

    run_concurrently(spark, *[partial(load_partition, year) for year in csv_paths])
    schema = StructType([*ATHLETE_ENTRIES_SCHEMA, StructField("year", IntegerType())])
    return spark.read.schema(schema).parquet(table_path)


def open_athlete_master(spark: SparkSession, path: str) -> UpsertTable:
    """Open the master table, which holds one current row per athlete and is populated by `merge_edition`."""
    return UpsertTable(
        spark, path, StructType.fromDDL(_MASTER_SCHEMA), _get_latest_athlete_records
    )


def merge_edition(master: UpsertTable, year: int, entries: DataFrame) -> bool:
    """Upsert one year's raw entries into the master table. Years can be merged in any order.

    Returns False without changing the table if the year was already merged.
    """
    valid_entries = uppercase_text(entries).filter(col("id").isNotNull())
    return master.upsert(
        year,
        valid_entries.withColumns({"first_year": lit(year), "last_year": lit(year)}),
    )


def _get_latest_athlete_records(rows: DataFrame) -> DataFrame:
    """Deduplicate athletes, taking all attributes from the latest year's first row (ascending, nulls last)."""
    nulls_last_keys = [
        key
        for name in _MASTER_ATTRIBUTES
        for key in (col(name).isNull().alias(f"no_{name}"), col(name))
    ]
    latest_record = F.min(struct((-col("last_year")).alias("age"), *nulls_last_keys))
    merged = rows.groupBy("id").agg(
        latest_record.alias("chosen"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    return merged.select(
        "id",
        *[f"chosen.{name}" for name in _MASTER_ATTRIBUTES],
        "first_year",
        "last_year",
    )
