"""Turn candidate groups into similarity links and near-duplicate clusters.

A similarity join supplies the candidate groups and a function that compares rows within a group. Groups
too large for one task are split into blocks, and each pair of blocks is compared separately as a *tile*.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
    zeroifnull,
)

from tallyhall.llm.arrays import run_start_mask, find_roots
from tallyhall.llm.tasks import Columns, map_partitions, rebatch_by_group
from tallyhall.operators.graphs import connected_components, relabel_by_min_node
from tallyhall.operators.joins import skew_join
from tallyhall.scratch import spool
from tallyhall.session import get_shuffle_partitions

BLOCK_BYTES = 8 * 2**20
BLOCK_ROWS = 128

# A batch of links as parallel arrays: earlier row indices, later row indices and similarities.
LinkArrays = tuple[np.ndarray, np.ndarray, np.ndarray]

# Takes a tile and, for each row, the number of leading rows in the tile to compare it with.
# A pair that occurs in several groups must be emitted by exactly one of them.
CompareFn = Callable[[pa.RecordBatch, np.ndarray], Iterator[LinkArrays]]


def partition_into_tiles(members: DataFrame, contents: DataFrame) -> DataFrame:
    """Replicate the `contents` of each `id` to its tiles and repartition by tile.

    `members` is a materialized table of `id`, `group` and `bytes`. More blocks mean more row replication,
    so a large group gets just enough blocks to keep every task busy, unless memory limits require more.
    """
    num_partitions = get_shuffle_partitions(members.sparkSession)
    blocks_for_parallelism = least(
        floor(count("*") / BLOCK_ROWS), lit(math.isqrt(2 * num_partitions))
    )
    blocks_for_memory = least(ceil(F.sum("bytes") / BLOCK_BYTES), count("*"))
    num_blocks = greatest(blocks_for_parallelism, blocks_for_memory).alias("blocks")
    groups = members.groupBy("group").agg(count("*").alias("rows"), num_blocks)
    candidates = skew_join(
        members.drop("bytes"), groups.filter(col("rows") > 1).drop("rows"), ["group"]
    )

    row_block = pmod(xxhash64("id"), "blocks")
    other_block = col("other")
    return (
        skew_join(candidates, contents, ["id"])
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn(
            "tile",
            xxhash64(
                "group", least(row_block, other_block), greatest(row_block, other_block)
            ),
        )
        .withColumn("side", signum(row_block - other_block).cast("byte"))
        .drop("blocks", "other")
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "group", "side", "id")
    )


def _find_batch_links(
    batch: pa.RecordBatch, compare: CompareFn
) -> Iterator[LinkArrays]:
    """Yield the links in each tile of a batch.

    In a single-block tile (side 0), rows are compared with each other. In other tiles, rows of the
    higher block (side 1) are compared with rows of the lower block (side -1).
    """
    is_tile_start = run_start_mask(batch["tile"].to_numpy()) | run_start_mask(
        batch["group"].to_numpy()
    )
    sides = batch["side"].to_numpy()
    for start, end in pairwise([*np.flatnonzero(is_tile_start).tolist(), len(batch)]):
        side = sides[start:end]
        compare_counts = (
            np.arange(end - start)
            if side[0] == 0
            else (side > 0) * np.count_nonzero(side < 0)
        )
        if compare_counts[-1]:
            for earlier, later, similarity in compare(batch[start:end], compare_counts):
                yield start + earlier, start + later, similarity


def _union_components(
    parents: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components connected by a batch of links using vectorized union-find."""
    while (unmerged := parents[src] != parents[dst]).any():
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        parents = find_roots(parents)
    return parents


@dataclass(frozen=True)
class Links:
    """The result of a similarity join, with each group of duplicates represented by its minimum id.

    Duplicates are rows that all link to each other and to exactly the same other rows.
    `membership` holds each row's `id`, its representative (`original`) and the group size (`copies`).
    """

    membership: DataFrame
    tiles: DataFrame
    compare: CompareFn

    def pairs(self) -> DataFrame:
        """Return every link between representatives as `id_a`, `id_b` and `similarity`, with `id_a` < `id_b`."""
        compare = self.compare

        def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in rebatch_by_group(batches, "tile"):
                ids = batch["id"].to_numpy()
                for src, dst, similarity in _find_batch_links(batch, compare):
                    yield np.minimum(ids[src], ids[dst]), np.maximum(
                        ids[src], ids[dst]
                    ), similarity

        return map_partitions(
            self.tiles, emit_pairs, "id_a long, id_b long, similarity double"
        )

    def classes(self) -> DataFrame:
        """Return `membership` with each row's link count and connected component.

        `n_links` counts links to other rows, including duplicates. `component_id` is the minimum id in
        the component. Pairs are never shuffled: each task emits only per-row counts and a spanning forest.
        """
        compare = self.compare

        def build_spanning_forest(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for batch in rebatch_by_group(batches, "tile"):
                ids = batch["id"].to_numpy()
                copies = batch["copies"].to_numpy()
                parents = np.arange(len(ids))
                link_counts = np.zeros(len(ids), np.int64)
                for src, dst, _ in _find_batch_links(batch, compare):
                    np.add.at(link_counts, src, copies[dst])
                    np.add.at(link_counts, dst, copies[src])
                    parents = _union_components(parents, src, dst)
                linked_rows = np.flatnonzero(link_counts)
                yield ids[linked_rows], ids[parents[linked_rows]], link_counts[
                    linked_rows
                ]

        forest = spool(
            map_partitions(
                self.tiles, build_spanning_forest, "src long, dst long, links long"
            )
        )
        components = relabel_by_min_node(
            connected_components(forest.filter(col("src") != col("dst")).drop("links"))
        )
        node_stats = (
            components.unionByName(
                forest.withColumnRenamed("src", "node"), allowMissingColumns=True
            )
            .groupBy(col("node").alias("original"))
            .agg(F.max("label").alias("label"), F.sum("links").alias("links"))
        )
        new_columns = {
            "n_links": col("copies") - 1 + zeroifnull("links"),
            "component_id": coalesce("label", "original"),
        }
        return (
            skew_join(self.membership, node_stats, ["original"], "left")
            .withColumns(new_columns)
            .drop("label", "links")
        )
