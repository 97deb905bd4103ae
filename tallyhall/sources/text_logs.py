"""Read and write plain text files as log tables, preserving line numbers across parallel reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from tallyhall.operators.joins import skew_join
from tallyhall.operators.ordered import running_sum, sort_into_blocks
from tallyhall.scratch import spool
from tallyhall.sources.tables import replacing

_SPLIT_KEY = ["file", "split_start"]


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder of files in name order, as `seq`, a null `logged_at` and `line`."""
    return number_lines(with_source_metadata(spark.read.text(path)))


def write_text_log(log: DataFrame, path: str) -> None:
    """Export a log as text files in `seq` order, replacing any previous export."""
    with replacing(log.sparkSession, path) as staging_path:
        log.orderBy("seq").select("line").write.text(staging_path)


def with_source_metadata(text_df: DataFrame, file_times: bool = False) -> DataFrame:
    """Add the source file path and split offset to each line of a text source.

    Lines have no timestamp, so `logged_at` is null. With `file_times` it is the file's modification time.
    """
    logged_at = (
        col("_metadata.file_modification_time")
        if file_times
        else lit(None).cast("timestamp")
    )
    return text_df.select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        logged_at.alias("logged_at"),
    )


def number_lines(
    lines: DataFrame, first_seq: int = 1, work_folder: str | None = None
) -> DataFrame:
    """Assign sequence numbers, in file order, to the output of `with_source_metadata`.

    A single task reads each split sequentially, so a line's number is its position in the split plus the
    line count of all earlier splits. Only the per-split counts are sorted, never the lines. The result reads
    from intermediate tables, which are written to `work_folder` if one is given.
    """

    def materialize(df: DataFrame, name: str) -> DataFrame:
        return spool(df, f"{work_folder}/{name}" if work_folder else None)

    indexed_lines = materialize(
        lines.withColumn("row", monotonically_increasing_id()), "lines"
    )
    split_stats = indexed_lines.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"), F.max("row").alias("last_row")
    )
    split_ends = (
        sort_into_blocks(split_stats, [], _SPLIT_KEY)
        .scan(last_line=running_sum(col("lines")))
        .rows
    )
    offsets = materialize(
        split_ends.select(
            *_SPLIT_KEY, (col("last_line") - col("last_row")).alias("shift")
        ),
        "shifts",
    )
    seq = col("row") + col("shift") + (first_seq - 1)
    return skew_join(indexed_lines, offsets, _SPLIT_KEY).select(
        seq.alias("seq"), "logged_at", "line"
    )
