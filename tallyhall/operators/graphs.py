"""Graph algorithms implemented as joins and aggregations over an edge table with `src` and `dst` columns.

Neighbours are aggregated map-side and every join splits hot keys, so high-degree nodes do not cause
straggler tasks. Each iteration is materialized to shared storage before the next begins.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
)

from tallyhall.operators.joins import ROWS_PER_SHARD, repeated_join, skew_join
from tallyhall.scratch import materialize, spool

_PRUNE_INTERVAL_LEVELS = 4


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, preserving all other columns."""
    endpoints = stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return edges.select(
        endpoints, *[name for name in edges.columns if name not in ("src", "dst")]
    )


def _join_node_attribute(edges: DataFrame, nodes: DataFrame, attr: str) -> DataFrame:
    """Join a node attribute to both endpoints of each edge, as `src_<attr>` and `dst_<attr>`."""
    for side in ("src", "dst"):
        edges = skew_join(
            edges,
            nodes.select(col("node").alias(side), col(attr).alias(f"{side}_{attr}")),
            [side],
        )
    return edges


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each `node` over a fixed number of iterations, from distinct edges with a `weight`.

    In each iteration, any `rank` not propagated along an edge is redistributed uniformly (teleportation), so
    ranks sum to 1. Uniform mass propagates the same way whichever iteration adds it, so each propagation step
    is computed once and the ranks are a weighted sum of the steps. This avoids a global aggregate per iteration.
    """
    edges = spool(edges)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    probability = damping * col("weight") / col("outgoing")
    transitions = materialize(
        skew_join(edges, out_weights, ["src"]).select(
            "src", "dst", probability.alias("share")
        )
    )

    steps = [
        materialize(
            add_reverse_edges(edges)
            .select("src")
            .distinct()
            .withColumn("mass", lit(1.0))
        )
    ]
    with repeated_join(transitions, "src") as join_transitions:
        for _ in range(iterations):
            contributions = join_transitions(steps[-1]).groupBy(col("dst").alias("src"))
            steps.append(
                materialize(
                    contributions.agg(F.sum(col("mass") * col("share")).alias("mass"))
                )
            )
    all_steps = reduce(
        DataFrame.unionByName,
        [step.withColumn("age", lit(age)) for age, step in enumerate(steps)],
    )
    mass_by_age = dict(all_steps.groupBy("age").sum("mass").collect())

    teleport_by_age: list[float] = []
    for _ in steps:
        propagated = sum(
            amount * mass_by_age.get(age, 0.0)
            for age, amount in enumerate(teleport_by_age, start=1)
        )
        teleport_by_age.insert(0, (1 - propagated) / mass_by_age.get(0, 1.0))
    rank = F.sum(col("mass") * lit(teleport_by_age)[col("age")])
    return all_steps.groupBy(col("src").alias("node")).agg(rank.alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with a `label` identifying its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the lowest-hash node
    among itself and its neighbours, and the resulting graph is contracted again with a new hash seed.
    The graph shrinks by a constant factor each time, so even a long chain takes few iterations. The first
    iteration compares raw node IDs, which collapses a star centred on its minimum node in one step.
    """

    def normalize_edges(rows: DataFrame, *endpoints: str) -> DataFrame:
        return rows.select(
            least(*endpoints).alias("src"), greatest(*endpoints).alias("dst")
        ).distinct()

    levels = []
    edges = spool(normalize_edges(edges, "src", "dst"))
    while not levels or not edges.isEmpty():
        levels.append(spool(_label_by_min_hash_neighbour(edges, seed=len(levels))))
        cross_edges = _join_node_attribute(edges, levels[-1], "label").filter(
            col("src_label") != col("dst_label")
        )
        edges = spool(normalize_edges(cross_edges, "src_label", "dst_label"))

    def relabel(coarse: DataFrame, fine: DataFrame) -> DataFrame:
        mapping = coarse.select(col("node").alias("label"), col("label").alias("final"))
        return skew_join(fine, mapping, ["label"], "left").select(
            "node", coalesce("final", "label").alias("label")
        )

    return reduce(relabel, reversed(levels))


def _label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours. Seed 0 compares raw node IDs."""

    def sort_key(node: Column) -> Column:
        return xxhash64(lit(seed), node) if seed else node

    neighbour = min_by("dst", sort_key(col("dst")))
    label = when(sort_key(neighbour) < sort_key(col("src")), neighbour).otherwise(
        col("src")
    )
    return (
        add_reverse_edges(edges)
        .groupBy("src")
        .agg(label.alias("label"))
        .withColumnRenamed("src", "node")
    )


def relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Replace each `label` with the minimum `node` in its group, and add `group_size`."""
    labels = spool(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("least"), count("*").alias("group_size")
    )
    return (
        skew_join(labels, groups, ["label"])
        .drop("label")
        .withColumnRenamed("least", "label")
    )


def shortest_distances(
    edges: DataFrame,
    sources: DataFrame,
    graph_keys: Sequence[str],
    rows_per_task: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Compute the minimum hop count from any source `node` to every other reachable `node`, as `distance`.

    The `graph_keys` columns identify separate graphs. A graph with up to `rows_per_task` edges and sources is
    searched in a single task, regardless of depth. Larger graphs use a distributed breadth-first search that
    moves only the frontier, pruning edges into visited nodes until the remainder also fits in one task. Both
    inputs are read several times and should be materialized.
    """
    edges = edges.select(*graph_keys, "src", "dst")
    frontier = sources.select(*graph_keys, "node")
    results, depth = [], 0
    while True:
        rows = edges.unionByName(
            frontier.withColumnRenamed("node", "dst"), allowMissingColumns=True
        )
        large_graphs = spool(
            rows.groupBy(*graph_keys)
            .count()
            .filter(col("count") > rows_per_task)
            .drop("count")
        )
        results.append(
            _run_local_bfs(
                skew_join(rows, large_graphs, graph_keys, "anti"), graph_keys, depth
            )
        )
        if large_graphs.isEmpty():
            return reduce(DataFrame.unionByName, results)

        edges = spool(skew_join(edges, large_graphs, graph_keys, "semi"))
        visited = frontier = skew_join(
            frontier, large_graphs, graph_keys, "semi"
        ).withColumn("distance", lit(depth))
        for distance in range(depth + 1, depth + 1 + _PRUNE_INTERVAL_LEVELS):
            out_edges = skew_join(
                edges,
                frontier.withColumnRenamed("node", "src"),
                [*graph_keys, "src"],
                "semi",
            )
            reached = out_edges.select(*graph_keys, col("dst").alias("node")).distinct()
            frontier = spool(
                reached.join(visited, [*graph_keys, "node"], "anti").withColumn(
                    "distance", lit(distance)
                )
            )
            visited = visited.unionByName(frontier)
        results.append(spool(visited.filter(col("distance") > depth)))
        frontier = frontier.drop("distance")
        depth = depth + _PRUNE_INTERVAL_LEVELS
        active_edges = skew_join(
            edges, frontier.select(*graph_keys).distinct(), graph_keys, "semi"
        )
        edges = spool(
            skew_join(
                active_edges,
                visited.withColumnRenamed("node", "dst"),
                [*graph_keys, "dst"],
                "anti",
            )
        )


def _run_local_bfs(rows: DataFrame, graph_keys: Sequence[str], depth: int) -> DataFrame:
    """Run a breadth-first search on each small graph. Rows with a null `src` mark start nodes at `depth`."""

    def bfs(src_nodes: list, dst_nodes: list) -> list[tuple]:
        successors = {}
        for src, dst in zip(src_nodes, dst_nodes):
            successors.setdefault(src, []).append(dst)
        distances = dict.fromkeys(successors.get(None, ()), depth)
        queue = list(distances)
        for node in queue:
            for successor in successors.get(node, ()):
                if successor not in distances:
                    distances[successor] = distances[node] + 1
                    queue.append(successor)
        return [
            (node, distance) for node, distance in distances.items() if distance > depth
        ]

    @arrow_udf(
        f"array<struct<node: {rows.schema['dst'].dataType.simpleString()}, distance: int>>"
    )
    def bfs_udf(src_lists: pa.Array, dst_lists: pa.Array) -> pa.Array:
        result_type = pa.list_(
            pa.struct({"node": dst_lists.type.value_type, "distance": pa.int32()})
        )
        return pa.array(
            (
                bfs(srcs.as_py(), dsts.as_py())
                for srcs, dsts in zip(src_lists, dst_lists)
            ),
            result_type,
        )

    graphs = rows.groupBy(*graph_keys).agg(
        collect_list(struct("src", "dst")).alias("edges")
    )
    return graphs.select(*graph_keys, inline(bfs_udf("edges.src", "edges.dst")))


def count_common_neighbours(edges: DataFrame) -> DataFrame:
    """Add `common`, the number of triangles containing each edge. Edges must be distinct, with `src` < `dst`.

    Each edge is oriented toward its higher-degree endpoint. This limits every node, even a hub, to
    sqrt(2 x edges) successors, and intersecting the endpoints' successor lists finds each triangle once.
    """
    edges = spool(edges)
    degrees = (
        add_reverse_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(count("*").alias("degree"))
    )
    keep_direction = col("src_degree") <= col("dst_degree")
    oriented_edges = spool(
        _join_node_attribute(edges, degrees, "degree").select(
            when(keep_direction, col("src")).otherwise(col("dst")).alias("src"),
            when(keep_direction, col("dst")).otherwise(col("src")).alias("dst"),
        )
    )
    successors = oriented_edges.groupBy(col("src").alias("node")).agg(
        collect_list("dst").alias("next")
    )
    triangles = _join_node_attribute(oriented_edges, successors, "next").select(
        "src", "dst", explode(array_intersect("src_next", "dst_next")).alias("apex")
    )
    sides = triangles.select(
        stack(lit(3), "src", "dst", "src", "apex", "dst", "apex").alias("one", "other")
    )
    counts = sides.groupBy(
        least("one", "other").alias("src"), greatest("one", "other").alias("dst")
    ).agg(count("*").alias("common"))
    return edges.join(counts, ["src", "dst"], "left").fillna({"common": 0})
