"""Entry points for the transport jobs, which read log and topic tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhall.functions.text import strip
from tallyhall.plans.transport import health
from tallyhall.scratch import new_scratch_path
from tallyhall.sources.tables import read_table
from tallyhall.sources.text_logs import read_text_log, write_text_log


def log_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily lateness metrics for out-of-order lines in the judge and social logs."""
    return health.compute_daily_lateness(
        {
            name: read_table(spark, data_dir, name)
            for name in ("judge_log", "social_log")
        }
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the redelivered, undecodable and misrouted messages in each judge topic."""
    return health.audit_delivery(read_table(spark, data_dir, "judge_messages"))


def scan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the judge log as plain text and read back its non-blank lines, trimmed and with their line numbers."""
    export_path = new_scratch_path(spark, "judge-log-text")
    write_text_log(read_table(spark, data_dir, "judge_log"), export_path)
    lines = read_text_log(spark, export_path).select(
        col("seq").alias("line_number"), strip(col("line")).alias("line")
    )
    return lines.filter(col("line") != "")
