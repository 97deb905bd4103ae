"""Community detection by modularity-based label propagation."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhall.operators.graphs import add_reverse_edges
from tallyhall.operators.joins import Join, lookup_join, repeated_join, skew_join
from tallyhall.scratch import Spool, spool, workspace

logger = logging.getLogger(__name__)

# Gains within this tolerance are treated as equal.
_TIE_BREAK = 1e-9

# Re-evaluate all nodes once this fraction of the total weight may have moved. Affects performance, never the result.
_MAX_DRIFT = 0.05


@dataclass(frozen=True)
class _CommunityState:
    """Community assignments and statistics after an iteration.

    Aggregating `ledger` by `node` and `label` gives the node's edge weight to that community (`tie`), its
    neighbour count there (`neighbours`), and whether it is a member (`own`). `choices` contains at least every
    node that prefers, or nearly prefers, another label. `drift` is an upper bound on the fraction of the total
    weight that has moved since all nodes were last evaluated.
    """

    ledger: DataFrame
    volumes: DataFrame
    choices: DataFrame
    drift: float
    inner_weight: float
    modularity: float
    restless: int
    restless_share: float


def find_communities(edges: DataFrame, max_iterations: int = 200) -> DataFrame:
    """Return each `node` with its community `label`, total edge `weight` and intra-community `inner_weight`.

    Edges have `src`, `dst` and `weight`, and are treated as undirected. Uses modularity-based label
    propagation (Barber and Clark, 2009): a node joins the neighbouring community where its edge weight
    most exceeds the weight expected from that community's size. The size penalty keeps a hub's label
    from taking over the graph. Runs until modularity stops improving, and raises if that takes more than
    `max_iterations`. Every node in a non-singleton community has an edge within that community.

    Larger graphs need more iterations, but few nodes move in the later ones, so updates are incremental:
    only moved nodes message their neighbours, and only nodes whose best label may have changed are re-evaluated.
    """
    with workspace(edges.sparkSession) as checkpoint:
        endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
            "dst"
        )
        pairs = checkpoint(
            edges.filter(col("src") != col("dst"))
            .groupBy(*endpoints)
            .agg(F.sum("weight").alias("tie"))
        )
        adjacency = add_reverse_edges(pairs).withColumnRenamed("dst", "node")
        weights = checkpoint(
            adjacency.groupBy("node").agg(F.sum("tie").alias("weight"))
        )
        total_weight = weights.agg(F.sum("weight")).first()[0] or 1

        with repeated_join(
            checkpoint(skew_join(adjacency, weights, ["node"])), "src"
        ) as join_edges:
            moves, best_state = (
                checkpoint(_initialize_labels(weights, join_edges)).withColumn(
                    "own", lit(1)
                ),
                None,
            )
            strategies = iter(_MOVE_STRATEGIES)
            strategy = next(strategies)
            for iteration in range(max_iterations):
                new_state = _apply_moves(
                    best_state, moves, join_edges, total_weight, checkpoint
                )
                modularity, num_unstable = new_state.modularity, new_state.restless
                logger.info(
                    "iteration %d: modularity %.6f, %d nodes would move",
                    iteration + 1,
                    modularity,
                    num_unstable,
                )
                if (
                    best_state is None
                    or modularity > best_state.modularity + _TIE_BREAK
                ):
                    best_state = new_state
                else:
                    strategy = next(strategies, None)
                if strategy is None or (best_state is new_state and not num_unstable):
                    return spool(
                        _reassign_disconnected_nodes(
                            checkpoint(_get_memberships(best_state.ledger)), join_edges
                        )
                    )
                moves = _get_label_moves(
                    best_state.choices.filter(strategy(lit(str(iteration))))
                )
    raise RuntimeError(f"modularity was still rising after {max_iterations} iterations")


def _can_move_random_subset(seed: Column) -> Column:
    """Allow a random 75% of nodes to move. If all moved at once, neighbours would swap labels indefinitely."""
    return pmod(xxhash64(seed, "node"), lit(4)) != 0


def _can_move_one_way(seed: Column) -> Column:
    """Allow moves only to a label with a lower seeded hash. Slower, but no two communities can swap members."""
    return xxhash64(seed, "best") < xxhash64(seed, "label")


# Predicates for which nodes may move. If modularity does not improve, roll back the moves and use the next strategy.
_MOVE_STRATEGIES = (_can_move_random_subset, _can_move_one_way)


def _reassign_disconnected_nodes(choices: DataFrame, join_edges: Join) -> DataFrame:
    """Reassign nodes that simultaneous moves have left with no edge inside their community.

    Each joins the community it has the most edge weight to, counting only neighbours that are not being
    reassigned. A node with no such neighbours becomes a singleton community.
    """
    is_disconnected = col("inner_weight") == 0
    connected = choices.filter(~is_disconnected).select(
        col("node").alias("src"), "label"
    )
    candidates = (
        join_edges(connected).groupBy("node", "label").agg(F.sum("tie").alias("tie"))
    )
    best_labels = candidates.groupBy("node").agg(
        F.max(struct("tie", "label"))["label"].alias("home")
    )
    reassigned = choices.filter(is_disconnected).join(best_labels, "node", "left")
    label = coalesce("home", xxhash64(lit("alone"), "node")).alias("label")
    columns = ["node", "weight"]
    nodes = spool(
        choices.filter(~is_disconnected)
        .select(*columns, "label")
        .unionByName(reassigned.select(*columns, label))
    )

    neighbours = join_edges(nodes.select(col("node").alias("src"), "label"))
    inner_weights = neighbours.groupBy("node", "label").agg(
        F.sum("tie").alias("inner_weight")
    )
    return nodes.join(inner_weights, ["node", "label"], "left").fillna(
        {"inner_weight": 0}
    )


def _label_to_uniform() -> Column:
    """Map `label` to a deterministic value in (0, 1], uniformly distributed because labels are hashes."""
    return (pmod("label", lit(2**32)) + 1) / 2**32


def _initialize_labels(weights: DataFrame, join_edges: Join) -> DataFrame:
    """Label each node with the hash of a sampled neighbour, favouring heavy edges and penalising hubs.

    All nodes use the same random value for a given neighbour, so nodes with similar edges sample the same one.
    This takes about a third fewer iterations than starting with one label per node.
    """
    candidates = join_edges(
        weights.toDF("src", "src_weight").withColumn("label", xxhash64("src"))
    )
    affinity = col("tie") / sqrt(greatest("src_weight", "weight"))
    return candidates.groupBy("node", "weight").agg(
        min_by("label", -log(_label_to_uniform()) / affinity).alias("label")
    )


def _get_label_moves(choices: DataFrame) -> DataFrame:
    """Return two rows per node that prefers another label, with `own` -1 for the old label and 1 for the new."""
    membership_deltas = stack(lit(2), "label", lit(-1), "best", lit(1)).alias(
        "label", "own"
    )
    return choices.filter(col("best") != col("label")).select(
        "node", "weight", membership_deltas
    )


def _apply_moves(
    previous: _CommunityState | None,
    moves: DataFrame,
    join_edges: Join,
    total_weight: float,
    checkpoint: Spool,
) -> _CommunityState:
    """Return the state after applying the moves. `previous` stays valid so that they can be rolled back.

    If neither a node nor its neighbours moved, only volume changes affect its gains. While drift is
    small, these can only change its best label if it is marked `is_close`, so it is otherwise skipped.
    """
    volumes = checkpoint(_update_volumes(previous and previous.volumes, moves))
    deltas = _entries(moves, join_edges)
    if previous and (drift := previous.drift + previous.restless_share) <= _MAX_DRIFT:
        deltas = checkpoint(_aggregate_ledger(deltas))
        active_nodes = checkpoint(
            deltas.select("node")
            .union(previous.choices.filter("is_close").select("node"))
            .distinct()
        )
        candidates = _update_label_candidates(
            lookup_join(previous.ledger, active_nodes, ["node"]), deltas
        )
        ledger = previous.ledger.unionByName(deltas)
    else:
        candidates = checkpoint(
            _update_label_candidates(previous and previous.ledger, deltas)
        )
        drift = 0.0
        ledger = candidates.filter(_is_candidate_label()).drop("inner_change")
    choices = checkpoint(_select_best_labels(candidates, volumes, total_weight))

    is_unstable = col("best") != col("label")
    stats = choices.unionByName(volumes.select("volume"), allowMissingColumns=True).agg(
        zeroifnull(F.sum("inner_change")) + (previous.inner_weight if previous else 0),
        zeroifnull(F.sum((col("volume") / total_weight) ** 2)),
        count_if(is_unstable),
        zeroifnull(F.sum(when(is_unstable, F.abs(col("weight") / total_weight)))),
    )
    inner_weight, expected_fraction, num_unstable, unstable_fraction = stats.first()
    modularity = inner_weight / total_weight - expected_fraction
    return _CommunityState(
        ledger,
        volumes,
        choices,
        drift,
        inner_weight,
        modularity,
        num_unstable,
        unstable_fraction,
    )


def _update_volumes(earlier: DataFrame | None, moves: DataFrame) -> DataFrame:
    """Return each community's node count (`members`) and total node weight (`volume`) after the moves."""
    df = moves.select(
        "label",
        col("own").alias("members"),
        (col("own") * col("weight")).alias("volume"),
    )
    if earlier is not None:
        df = df.unionByName(earlier)
    volumes = df.groupBy("label").agg(
        F.sum("members").alias("members"), F.sum("volume").alias("volume")
    )
    return volumes.filter(col("members") > 0)


def _entries(moves: DataFrame, join_edges: Join) -> DataFrame:
    """Build the ledger deltas for the moved nodes and their neighbours."""
    messages = join_edges(
        moves.select(col("node").alias("src"), "label", col("own").alias("neighbours"))
    )
    neighbour_deltas = messages.drop("src").withColumns(
        {"tie": col("tie") * col("neighbours"), "own": lit(0)}
    )
    return neighbour_deltas.unionByName(
        moves.withColumns({"tie": lit(0), "neighbours": lit(0)})
    )


def _aggregate_ledger(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("tie", "neighbours", "own")]
    return ledger.groupBy("node", "weight", "label").agg(*sums, *extra_aggs)


def _is_candidate_label() -> Column:
    """Match a node's own and neighbouring labels. Uses counts because float weight deltas may not cancel exactly."""
    return (col("neighbours") > 0) | (col("own") > 0)


def _get_memberships(ledger: DataFrame) -> DataFrame:
    """Return each node with its current `label` and `inner_weight`."""
    inner_weight = (
        when(col("neighbours") > 0, col("tie")).otherwise(0).alias("inner_weight")
    )
    memberships = _aggregate_ledger(ledger).filter(
        (col("own") > 0) & col("label").isNotNull()
    )
    return memberships.select("node", "weight", "label", inner_weight)


def _update_label_candidates(ledger: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Merge the deltas into the ledger totals and add `inner_change`, the change in intra-community weight."""
    df = deltas.withColumn("is_old", lit(False))
    if ledger is not None:
        df = df.unionByName(ledger.withColumn("is_old", lit(True)))
    old_weight, was_member = (
        F.sum(when(col("is_old"), col(name))) for name in ("tie", "own")
    )
    return _aggregate_ledger(
        df,
        (F.sum("tie") * F.sum("own") - zeroifnull(old_weight * was_member)).alias(
            "inner_change"
        ),
    )


def _select_best_labels(
    candidates: DataFrame, volumes: DataFrame, total_weight: float
) -> DataFrame:
    """Select the label with the highest modularity gain for each node, as `best`. Ties favour the current label.

    `is_close` is false only if the node would keep its label even after its community gained `_MAX_DRIFT` of
    the total weight and every other community lost as much.
    """
    is_member = col("own") > 0
    volume_without_node = col("volume") - when(is_member, col("weight")).otherwise(0)
    gain = col("tie") - col("weight") * (volume_without_node / total_weight)
    score = when(
        _is_candidate_label(),
        gain + _TIE_BREAK * when(is_member, 2.0).otherwise(_label_to_uniform()),
    )
    drift_margin = when(
        is_member, 2 * _MAX_DRIFT * F.abs("weight") + _TIE_BREAK
    ).otherwise(0)
    return (
        lookup_join(candidates, volumes.drop("members"), ["label"], "left")
        .groupBy("node", "weight")
        .agg(
            F.max(when(is_member, col("label"))).alias("label"),
            max_by("label", score).alias("best"),
            max_by(~is_member, score - drift_margin).alias("is_close"),
            F.sum("inner_change").alias("inner_change"),
        )
    )
