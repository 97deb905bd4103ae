"""Parquet tables with idempotent writes: each load is applied exactly once across restarts and retries.

A load is written to a hidden staging folder and then renamed into place under its load name, so readers
never see a partially written folder and a retried load is skipped. Like Spark's streaming
checkpoints, this requires a single writer per table and a file system with atomic folder renames.
"""

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from tallyhall import files
from tallyhall.sources.tables import (
    create_empty_table,
    build_file_stream_reader,
    replace_table,
)

logger = logging.getLogger(__name__)

LOAD_COLUMN = "load"

_COMPACTION_FACTOR = 8
_LOAD_NUMBER_WIDTH = 10
_LOAD_NUMBER_GLOB = "[0-9]" * _LOAD_NUMBER_WIDTH


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[col(column.name).cast(column.dataType) for column in schema])


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, laid out as `<partition column>=<value>/load=<name>/`.

    Partition values and load names must be non-null and path-safe without escaping. Reads include
    each row's load name in the string column `load`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str

    def append(self, load: str | int, df: DataFrame) -> list[str]:
        """Append a load, skipping partitions written by an earlier attempt, and return all its partition values."""
        prefix = f"{self.partition_by}="
        with files.staging_folder(self.spark, self.path) as staging_path:
            _cast_to_schema(df, self.schema).write.partitionBy(
                self.partition_by
            ).parquet(staging_path)
            folders = [
                name
                for name in files.list_file_names(self.spark, staging_path)
                if name.startswith(prefix)
            ]
            for folder in folders:
                files.publish_if_absent(
                    self.spark,
                    f"{staging_path}/{folder}",
                    f"{self.path}/{folder}/{LOAD_COLUMN}={load}",
                )
        return [folder.removeprefix(prefix) for folder in folders]

    def read(
        self, partitions: Iterable[object] | None = None, load: str | int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by partition or load. Other folders are pruned before file listing."""
        prefix = f"{self.partition_by}="
        partition_names = {
            name
            for name in files.list_file_names(self.spark, self.path)
            if name.startswith(prefix)
        }
        if partitions is not None:
            partition_names &= {f"{prefix}{value}" for value in partitions}
        folders = [f"{self.path}/{name}" for name in sorted(partition_names)]
        if load is not None:
            folders = [f"{folder}/{LOAD_COLUMN}={load}" for folder in folders]
            folders = [folder for folder in folders if files.exists(self.spark, folder)]
        if not folders:
            return create_empty_table(self.spark, self._stored_schema)
        return (
            self.spark.read.schema(self._stored_schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def follow(
        self, partitions: Iterable[str], files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the given partitions from the first load onward. The table does not have to exist yet."""
        files.make_folder(self.spark, self.path)
        pattern = (
            f"{self.path}/{self.partition_by}={files.build_glob_pattern(partitions)}"
        )
        reader = build_file_stream_reader(
            self.spark, self._stored_schema, files_per_batch
        )
        return reader.option("basePath", self.path).parquet(pattern)

    @property
    def _stored_schema(self) -> StructType:
        data_fields = [
            column for column in self.schema if column.name != self.partition_by
        ]
        return StructType(
            [
                *data_fields,
                self.schema[self.partition_by],
                StructField(LOAD_COLUMN, StringType()),
            ]
        )


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with load size rather than table size.

    `combine` reduces rows to one per key, for example by summing counts or keeping the latest row.
    Its result must not depend on how the rows are split across loads.

    Each upsert writes the changed keys to a folder `<number>-<load>`, and `read` merges these folders.
    Every 8th upsert also compacts the previous 7, every 64th the previous 63, and so on. A read
    therefore opens few folders, and a row is rewritten only a logarithmic number of times.
    Folders written by this instance are emptied `grace_seconds` after compaction supersedes them, which
    gives in-flight reads time to finish. External readers should use an `export`, not the folders.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    grace_seconds: float = 1800
    _last_current: dict[str, float] = field(
        default_factory=dict, init=False, compare=False
    )

    def upsert(self, load: str | int, df: DataFrame) -> bool:
        """Insert new keys and update existing ones. Return False if this load was already applied."""
        encoded_load = quote(str(load), safe="")
        if files.count_files(
            self.spark, self.path, f"{_LOAD_NUMBER_GLOB}-{encoded_load}"
        ):
            logger.info(
                "%s: load %s was applied before and is skipped", self.path, load
            )
            return False
        load_number = self._load_count() + 1
        df = _cast_to_schema(df, self.schema)
        if numbers_to_compact := _get_covering_folders(
            load_number - 1, after=load_number - _count_covered_loads(load_number)
        ):
            df = df.unionByName(self._scan(numbers_to_compact))
        folder = f"{load_number:0{_LOAD_NUMBER_WIDTH}d}-{encoded_load}"
        with files.staging_folder(self.spark, self.path) as staging_path:
            _cast_to_schema(self.combine(df), self.schema).write.parquet(staging_path)
            files.rename(self.spark, staging_path, f"{self.path}/{folder}")
        logger.info("%s: load %s is stored as number %d", self.path, load, load_number)
        self._empty_superseded(folder, load_number)
        return True

    def read(self) -> DataFrame:
        """Read the table as of the last committed upsert, with one row per key."""
        active_numbers = _get_covering_folders(self._load_count())
        if not active_numbers:
            return create_empty_table(self.spark, self.schema)
        df = self._scan(active_numbers)
        return (
            df
            if len(active_numbers) == 1
            else _cast_to_schema(self.combine(df), self.schema)
        )

    def export(self, path: str) -> DataFrame:
        """Write the table as plain Parquet with one row per key, replacing any previous export."""
        return replace_table(self.read(), path)

    def loads(self) -> list[str]:
        """Return the names of the loads applied so far, oldest first."""
        return [
            unquote(folder.partition("-")[2])
            for folder in self._folders(_LOAD_NUMBER_GLOB)
        ]

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by compaction, which new reads no longer open.

        A retention job may empty those left by earlier runs. It must keep the folders, whose names record the loads.
        """
        folders = self._folders(_LOAD_NUMBER_GLOB)
        active_numbers = _get_covering_folders(len(folders))
        return [
            f"{self.path}/{folder}"
            for number, folder in enumerate(folders, start=1)
            if number not in active_numbers
        ]

    def _empty_superseded(self, new_folder: str, load_number: int) -> None:
        now = time.monotonic()
        recently_active = {*_get_covering_folders(load_number - 1), load_number}
        for folder in [*self._last_current, new_folder]:
            if int(folder[:_LOAD_NUMBER_WIDTH]) in recently_active:
                self._last_current[folder] = now
            elif now - self._last_current[folder] >= self.grace_seconds:
                files.delete_folder_files(self.spark, f"{self.path}/{folder}")
                del self._last_current[folder]

    def _load_count(self) -> int:
        return files.count_files(self.spark, self.path, f"{_LOAD_NUMBER_GLOB}-*")

    def _folders(self, number_pattern: str) -> list[str]:
        return files.list_file_names(self.spark, self.path, f"{number_pattern}-*")

    def _scan(self, load_numbers: list[int]) -> DataFrame:
        folders = self._folders(
            files.build_glob_pattern(
                f"{number:0{_LOAD_NUMBER_WIDTH}d}" for number in load_numbers
            )
        )
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )


def _count_covered_loads(load_number: int) -> int:
    """Return how many consecutive loads, ending with `load_number`, are stored in that load's folder."""
    covered = 1
    while load_number % (covered * _COMPACTION_FACTOR) == 0:
        covered *= _COMPACTION_FACTOR
    return covered


def _get_covering_folders(last: int, after: int = 0) -> list[int]:
    """Return the numbers of the folders that together cover each load from `after` + 1 to `last` exactly once."""
    load_numbers = []
    while last > after:
        load_numbers.append(last)
        last -= _count_covered_loads(last)
    return load_numbers
