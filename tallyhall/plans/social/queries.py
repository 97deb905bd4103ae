"""Entry points for the social network batch jobs, which read the `social_log` table from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.plans.social import engagement, events, network
from tallyhall.scratch import new_scratch_path
from tallyhall.sources.tables import read_table


def _read_social_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "social_log")


def ingest_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the social log as typed columns, in a new folder under `spark.checkpoint.dir`."""
    return events.ingest_log(
        _read_social_log(spark, data_dir), new_scratch_path(spark, "social-events")
    )


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's event counts by kind and its number of distinct actors."""
    return engagement.post_engagement(_read_social_log(spark, data_dir))


def top_fans_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's top five fans by event count."""
    return engagement.get_top_fans(_read_social_log(spark, data_dir))


def latest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent comments on each post."""
    return engagement.latest_comments(_read_social_log(spark, data_dir))


def approx_owner_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each owner's audience size using distinct-count sketches."""
    return engagement.estimate_owner_reach(_read_social_log(spark, data_dir))


def share_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the share graph, with counts for each sender-recipient pair."""
    return network.share_edges(_read_social_log(spark, data_dir))


def mutual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs with reciprocal engagement and their number of common mutuals."""
    return network.mutual_accounts(_read_social_log(spark, data_dir))


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts with PageRank, so that engagement from influential accounts carries more weight."""
    return network.account_influence(_read_social_log(spark, data_dir))


def share_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weakly connected components of the share graph."""
    return network.share_components(_read_social_log(spark, data_dir))


def share_cascade_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of accounts reached by each post's share cascade and its maximum depth in hops."""
    return network.share_cascade_depth(_read_social_log(spark, data_dir))


def social_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that interact mostly with each other."""
    return network.detect_communities(_read_social_log(spark, data_dir))
