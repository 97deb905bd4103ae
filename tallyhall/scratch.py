"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhall import files

Spool = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may go without, and gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = files.create_temp_folder(spark, tempfile.gettempdir())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a path under the scratch root that is unique across jobs and runs."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage. Use for results that are read more than once."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, giving Spark accurate size statistics.

    Prefer this to `materialize` when size estimates matter: downstream joins broadcast the table only if it
    is actually small, and iterative joins do not compound estimates until planning stalls. Without `path`,
    the table is kept under the scratch root until the application exits.
    """
    spark = rows.sparkSession
    path = path or f"{files.create_temp_folder(spark, get_scratch_root(spark))}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Spool]:
    """Yield a `spool` function whose tables are deleted on exit. Results used afterwards must not depend on them."""
    with files.staging_folder(spark, get_scratch_root(spark)) as staging_dir:
        yield lambda rows: spool(rows, f"{staging_dir}/{uuid.uuid4().hex}")
