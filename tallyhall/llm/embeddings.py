"""Find near-duplicate vectors with a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2011).

Similar vectors have the same nearest reference points, or pivots. A vector's signature is the ordered list
of its nearest pivots, and the vector is added to the inverted lists of the first few. Two vectors in the same
list are candidates if their signatures share enough pivots. Candidates are verified by cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    shiftleft,
    size,
    to_json,
)

from tallyhall.llm import corpus
from tallyhall.llm.arrays import (
    InvertedIndex,
    to_list_array,
    parent_row_indices,
    concat_ranges,
    get_list_buffers,
)
from tallyhall.llm.links import LinkArrays, Links, partition_into_tiles
from tallyhall.llm.tasks import Columns, map_partitions
from tallyhall.operators.joins import lookup_join
from tallyhall.scratch import spool, workspace

# Score and count matrices are computed in chunks of this many cells.
_MAX_CHUNK_CELLS = 2**18
_QUERY_BATCH_SIZE = 32


@dataclass(frozen=True)
class PivotIndex:
    """Pivot index configuration. The defaults give over 99% recall at a cosine similarity of 0.95.

    The number of sampled pivots is `pivots_per_root` times the square root of the vector count, which
    balances signature cost against search cost. Their total size is capped at `pivot_bytes`.
    Lower thresholds need a higher `listed` and a lower `min_shared`.
    """

    threshold: float = 0.95
    described: int = 16
    listed: int = 5
    min_shared: int = 4
    pivots_per_root: int = 8
    pivot_bytes: int = 32 * 2**20

    def choose_pivots(self, vectors: DataFrame) -> np.ndarray:
        """Sample pivots, dropping any close to an earlier one, since several pivots in a cluster would split it."""
        count, dim = vectors.agg(
            F.count("*"), coalesce(F.max(size("vector")), lit(1))
        ).first()
        sample_size = min(
            math.ceil(self.pivots_per_root * math.sqrt(count)),
            max(self.pivot_bytes // (8 * dim), 1),
        )
        sample = (
            corpus.bounded_sample(vectors, "id", sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        candidates = _normalize_vectors(sample, dim).astype(np.float32)
        double_angle_cosine = 2 * self.threshold**2 - 1
        is_redundant = np.zeros(len(candidates), bool)
        for chunk in _chunk_slices(len(candidates), len(candidates) // 16):
            is_close = (
                candidates[chunk] @ candidates[: chunk.stop].T >= double_angle_cosine
            )
            is_redundant[chunk] = np.tril(is_close, chunk.start - 1).any(axis=1)
        return candidates[~is_redundant]

    def describe(self, vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
        """Add a `nearest` column with the indices of each vector's nearest pivots, in ascending order of distance."""
        broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
        top_k = min(self.described, len(pivots))

        def add_nearest_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for chunk in _chunk_slices(
                    len(batch), len(broadcast_pivots.value) // 8
                ):
                    rows = batch[chunk]
                    distances = (
                        -_normalize_vectors(
                            rows["vector"], broadcast_pivots.value.shape[1]
                        ).astype(np.float32)
                        @ broadcast_pivots.value.T
                    )
                    nearest = distances.argpartition(top_k - 1)[:, :top_k]
                    nearest = np.take_along_axis(
                        nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
                    )
                    yield *rows.columns, to_list_array(
                        nearest.ravel().astype(np.int32),
                        top_k * np.arange(len(rows) + 1),
                    )

        return map_partitions(
            vectors, add_nearest_pivots, f"{vectors.schema.toDDL()}, nearest array<int>"
        )

    def search_list(
        self, tile: pa.RecordBatch, probe_limits: np.ndarray
    ) -> Iterator[LinkArrays]:
        """Yield the links in a tile of one pivot's inverted list.

        A pair that shares several lists is emitted only by the one with the lowest pivot index.
        """
        pivot = tile["group"][0].as_py() & 0xFFFFFFFF
        unit_vectors = _normalize_vectors(tile["vector"], len(tile["vector"][0]))
        nearest = get_list_buffers(tile["nearest"])[0].reshape(len(tile), -1)
        top_k = nearest.shape[1]
        num_indexed = probe_limits[-1]
        in_lower_list = (np.arange(top_k) < self.listed) & (nearest < pivot)
        tile_pivots, local_pivot_ids = np.unique(nearest, return_inverse=True)
        inverted_index = InvertedIndex(
            local_pivot_ids[:num_indexed].ravel(), len(tile_pivots)
        )

        # Batch the queries so that the inverted lists of their shared pivots are read only once.
        query_rows = np.flatnonzero(probe_limits)
        for chunk in _chunk_slices(
            len(query_rows), max(num_indexed, _MAX_CHUNK_CELLS // _QUERY_BATCH_SIZE)
        ):
            rows = query_rows[chunk]
            query_pivots, pivot_columns = np.unique(
                local_pivot_ids[rows], return_inverse=True
            )
            positions, sizes = inverted_index.places_of(query_pivots)
            query_masks, indexed_masks = (
                np.zeros((2, count, len(query_pivots)), np.float32)
                for count in (len(rows), num_indexed)
            )
            query_masks[:, np.arange(len(rows))[:, None], pivot_columns] = (
                np.ones_like(pivot_columns),
                in_lower_list[rows],
            )
            indexed_masks[:, positions // top_k, parent_row_indices(sizes)] = (
                np.ones_like(positions),
                in_lower_list.ravel()[positions],
            )
            shared_counts, lower_list_counts = query_masks @ indexed_masks.mT

            belongs_to_tile = (lower_list_counts == 0) & (
                np.arange(num_indexed) < probe_limits[rows, None]
            )
            is_candidate = belongs_to_tile & (
                shared_counts >= min(self.min_shared, top_k)
            )
            columns = np.flatnonzero(is_candidate.any(axis=0))
            similarities = unit_vectors[rows] @ unit_vectors[columns].T
            row, column = np.nonzero(
                is_candidate[:, columns] & (similarities >= self.threshold)
            )
            yield columns[column], rows[row], similarities[row, column]


def find_near_duplicates(
    embeddings: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return each `vec_id` with `n_links`, `component_id` (its connected component's minimum id) and a `kept` flag.

    An `embedding` that is null, empty or all zeros, or contains a null or non-finite value, has no links.
    Vectors of different dimensions are never linked, and identical vectors always are. Rows with a null
    id are ignored, and duplicate ids keep the maximum vector. Other columns are not read.
    """
    components = (
        similarity_join(embeddings, index).classes().withColumnRenamed("id", "vec_id")
    )
    return components.select(
        "vec_id",
        "n_links",
        "component_id",
        (col("vec_id") == col("component_id")).alias("kept"),
    )


def similarity_join(embeddings: DataFrame, index: PivotIndex = PivotIndex()) -> Links:
    """Return the links used by `find_near_duplicates`, for callers that need the individual pairs."""
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    vectors = corpus.deduplicate_by_id(vectors, "id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = coalesce(
        is_finite & exists("vector", lambda value: value != 0), lit(False)
    )
    valid_vectors = vectors.filter(is_valid)
    invalid_membership = vectors.filter(~is_valid).select(
        "id", col("id").alias("original"), lit(1).alias("copies")
    )

    with workspace(embeddings.sparkSession) as materialize:
        membership = spool(
            corpus.find_exact_duplicates(
                valid_vectors, to_json("vector"), materialize
            ).unionByName(invalid_membership)
        )
        representatives = membership.filter(col("id") == col("original")).drop(
            "original"
        )
        unique_vectors = materialize(
            lookup_join(valid_vectors, representatives, ["id"])
        )
        signatures = spool(
            index.describe(unique_vectors, index.choose_pivots(unique_vectors))
        )
    dim = size("vector").cast("long").alias("width")
    postings = signatures.select(
        "id", dim, explode(F.slice("nearest", 1, index.listed)).alias("pivot")
    )
    group_key = shiftleft("width", 32) + col("pivot")
    members = postings.select(
        "id", group_key.alias("group"), (8 * col("width")).alias("bytes")
    )
    return Links(
        membership, partition_into_tiles(members, signatures), index.search_list
    )


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return float64 unit vectors, zero-padded to `dim`. Scaling first avoids overflow and underflow in the norm."""
    values, offsets = get_list_buffers(vectors)
    matrix = np.zeros((len(vectors), dim))
    matrix[parent_row_indices(np.diff(offsets)), concat_ranges(0, np.diff(offsets))] = (
        values
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _chunk_slices(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    step = max(_MAX_CHUNK_CELLS // max(cells_per_row, 1), 1)
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )
