"""Batch and streaming Parquet readers, and writers that replace a previous run's output."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import PurePosixPath
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyhall import files
from tallyhall.sources.schemas import (
    GAMES_YEARS,
    LOG_SCHEMA,
    TABLE_SCHEMAS,
    athlete_table,
)

# Process a backlog in batches of about this size to limit reprocessing after a failure.
BYTES_PER_BATCH = 256 * 2**30

REPLACED_SUFFIX = "_replaced"

_REPLACEABLE_MARKER = "_REPLACEABLE"
_OUTPUT_NAME_PATTERN = re.compile(rf"{_REPLACEABLE_MARKER}|_SUCCESS|part-\d+-.*|\w+=.*")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, which may be a single file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_editions(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Read the athlete table for each edition of the games, keyed by year."""
    return {
        year: read_table(spark, data_dir, athlete_table(year)) for year in GAMES_YEARS
    }


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet` as a stream."""
    return build_file_stream_reader(spark, TABLE_SCHEMAS[name]).parquet(
        to_stream_path(spark, f"{data_dir}/{name}.parquet")
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log table recursively from all Parquet files at or under `path`."""
    return spark.read.schema(LOG_SCHEMA).parquet(path, recursiveFileLookup=True)


def stream_log(spark: SparkSession, path: str) -> DataFrame:
    """Stream a log table from the Parquet files that arrive under `path`."""
    return build_file_stream_reader(spark, LOG_SCHEMA).parquet(
        to_stream_path(spark, path), recursiveFileLookup=True
    )


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a valid streaming source path. Spark rejects a single file but accepts a glob that matches it."""
    folder, slash, name = path.rpartition("/")
    return (
        folder + slash + files.build_glob_pattern([name])
        if files.is_file(spark, path)
        else path
    )


def build_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader that limits batches by file count if given, otherwise by size."""
    # By default Spark skips a file that arrives with a modification time more than a week old.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder that replaces `path` when the block succeeds.

    Any previous output is untouched until then, and is moved to the sibling `_replaced` folder for
    rollback; nothing is deleted. Raises FileExistsError if `path` has content this function did not write.
    """
    existing_names = files.list_file_names(spark, path)
    unexpected_names = [
        name
        for name in existing_names
        if _REPLACEABLE_MARKER not in existing_names
        or not _OUTPUT_NAME_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is not the output of an earlier run"
        )
    parent = files.parent(spark, path)
    with files.staging_folder(spark, parent) as staging_path:
        yield staging_path
        files.write_text(spark, f"{staging_path}/{_REPLACEABLE_MARKER}", "")
        backup_path = f"{parent}/{REPLACED_SUFFIX}/{quote(PurePosixPath(path).name)}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        if files.exists(spark, path):
            files.rename(spark, path, backup_path)
        try:
            files.rename(spark, staging_path, path)
        except Exception:
            files.publish_if_absent(spark, backup_path, path)
            raise


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows as a Parquet table in place of an earlier run's, and return what is stored."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
