"""Graph analytics on engagement and shares between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    sort_array,
)

from tallyhall.operators import graphs
from tallyhall.operators.columns import compute_once
from tallyhall.operators.communities import find_communities
from tallyhall.operators.joins import skew_join
from tallyhall.plans.social.events import (
    POST_KEY,
    SHARE,
    count_engagements,
    parse_events,
    extract_recipients,
)
from tallyhall.scratch import spool


def _explode_share_recipients(log: DataFrame) -> DataFrame:
    """Explode each share into one edge from the actor (`src`) to each listed recipient (`dst`)."""
    return parse_events(log, SHARE).select(
        *POST_KEY,
        "seq",
        col("actor").alias("src"),
        explode(extract_recipients()).alias("dst")
    )


def share_edges(log: DataFrame) -> DataFrame:
    """Count mentions, distinct shares and distinct posts for each sender-recipient pair."""
    # Sorting makes a share's duplicate recipients adjacent, so each first occurrence is easy to detect.
    shares = compute_once(
        parse_events(log, SHARE), listed=sort_array(extract_recipients())
    )
    is_first_occurrence = ~col("recipient").eqNullSafe(
        get("listed", col("position") - 1)
    )
    return (
        shares.select("*", posexplode("listed").alias("position", "recipient"))
        .groupBy(col("actor").alias("sender"), "recipient", *POST_KEY)
        .agg(
            count("*").alias("mentions"), count_if(is_first_occurrence).alias("shares")
        )
        .groupBy("sender", "recipient")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum("shares").alias("shares"),
            count("*").alias("posts"),
        )
    )


def mutual_accounts(log: DataFrame) -> DataFrame:
    """Find pairs of accounts that engage with each other's posts, and count their common mutuals."""
    actor, owner = col("actor"), col("owner")
    mutual_pairs = (
        parse_events(log)
        .groupBy(least(actor, owner).alias("src"), greatest(actor, owner).alias("dst"))
        .agg(
            count_if(actor < owner).alias("a_to_b"),
            count_if(actor > owner).alias("b_to_a"),
        )
        .filter(least("a_to_b", "b_to_a") > 0)
    )
    column_renames = {
        "src": "account_a",
        "dst": "account_b",
        "common": "common_mutuals",
    }
    return graphs.count_common_neighbours(mutual_pairs).withColumnsRenamed(
        column_renames
    )


def account_influence(log: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each account's PageRank over actor-to-owner edges weighted by event count."""
    return graphs.page_rank(
        count_engagements(log).toDF("src", "dst", "weight"), iterations
    ).toDF("account", "influence")


def share_components(log: DataFrame) -> DataFrame:
    """Find the weakly connected components of the share graph, each labelled with its minimum handle."""
    components = graphs.relabel_by_min_node(
        graphs.connected_components(_explode_share_recipients(log))
    )
    return components.select("node", "label", "group_size").toDF(
        "account", "component", "component_size"
    )


def share_cascade_depth(log: DataFrame) -> DataFrame:
    """Compute the number of accounts reached by each post's share cascade and its maximum depth in hops.

    The seed nodes (`starters`) are the post's first sharer and any sharers who own it or never received it.
    """
    edges = spool(
        _explode_share_recipients(log)
        .groupBy(*POST_KEY, "src", "dst")
        .agg(F.min("seq").alias("seq"))
    )
    sender = col("src").alias("node")
    recipients = (
        edges.filter(col("dst") != col("owner"))
        .select(*POST_KEY, col("dst").alias("node"))
        .distinct()
    )
    root_senders = skew_join(
        edges.select(*POST_KEY, sender), recipients, [*POST_KEY, "node"], "anti"
    )
    first_senders = edges.groupBy(*POST_KEY).agg(min_by("src", "seq").alias("node"))
    seed_nodes = spool(root_senders.unionByName(first_senders).distinct())

    distances = graphs.shortest_distances(edges, seed_nodes, POST_KEY).unionByName(
        seed_nodes.withColumn("distance", lit(0))
    )
    distance = col("distance")
    return distances.groupBy(*POST_KEY).agg(
        count_if(distance == 0).alias("starters"),
        count_if(distance > 0).alias("reached"),
        F.max(distance).alias("max_depth"),
    )


def detect_communities(log: DataFrame) -> DataFrame:
    """Assign a community, labelled with its minimum handle, to every account that has interacted with another.

    Each event adds edges from its actor to the post's owner and to any share recipients. `ties` is an
    account's weighted degree, and `inner_share` is the fraction of that weight within its community.
    """
    neighbours = explode(array_union(array("owner"), extract_recipients()))
    edges = parse_events(log).select(
        col("actor").alias("src"), neighbours.alias("dst"), lit(1).alias("weight")
    )
    return graphs.relabel_by_min_node(find_communities(edges)).select(
        col("node").alias("account"),
        col("label").alias("community"),
        col("group_size").alias("community_size"),
        col("weight").alias("ties"),
        (col("inner_weight") / col("weight")).alias("inner_share"),
    )
