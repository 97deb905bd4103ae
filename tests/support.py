"""Helpers for building small tables and comparing results."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.sources.schemas import LOG_SCHEMA, TABLE_SCHEMAS

START_TIME = datetime(2024, 3, 4, tzinfo=UTC)

# Disable partition coalescing so small tables span multiple partitions like large ones, and use a non-UTC time zone.
MULTI_PARTITION_NON_UTC_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def minutes_after_start(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after `START_TIME`."""
    return START_TIME + timedelta(minutes=minutes)


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_log_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Create a log DataFrame with sequence numbers starting at 1 and timestamps one minute apart."""
    return create_df(
        spark,
        [
            (seq, minutes_after_start(seq), line)
            for seq, line in enumerate(lines, start=1)
        ],
        LOG_SCHEMA,
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every source table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_stream_file(
    folder: Path, rows: Iterable[Sequence], schema: StructType
) -> None:
    """Atomically add one Parquet file to a streaming source directory."""
    folder.mkdir(exist_ok=True)
    staging_path = folder / "_arriving"
    pq.write_table(create_arrow_table(rows, schema), staging_path)
    staging_path.rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def read_document(folder: Path) -> str:
    """Concatenate the text of the part files in `folder`, in filename order."""
    return "".join(part.read_text() for part in sorted(folder.glob("part-*")))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first. Timestamps are converted to UTC."""
    columns = [
        [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in _as_arrow(table).columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, f"{value:.6e}" if isinstance(value, float) else value)
        for value in row
    ]


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual = _as_arrow(actual)
    assert actual.column_names == expected.column_names
    expected_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in sorted_rows(expected)
    ]
    assert sorted_rows(actual) == expected_rows


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC, the probability that a random positive scores higher than a random negative."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
