"""Find near-duplicate documents by the exact Jaccard similarity of their word shingles.

The join uses prefix filtering: two similar sets must overlap in their *prefixes*, their few rarest
elements. It is exact except for collisions of 64-bit shingle hashes:

1. Deduplicate identical texts, keeping one representative of each.
2. Prune documents whose entire prefix would consist of shingles unique to them. This removes most documents.
3. Sort each remaining document's shingles by frequency. Similar texts that differ only in unique shingles,
   such as a template with a serial number, have the same links and also share one representative.
4. Build posting lists from the prefix shingles.
5. Group the lists by their minimum document id. Near duplicates share most lists, so each set is shuffled
   to a few groups rather than once per list or candidate. `set_join` joins the sets within a group.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhall.llm import corpus
from tallyhall.llm.arrays import distinct, to_list_array, sizes_to_offsets, mix_hash64
from tallyhall.llm.links import Links, partition_into_tiles
from tallyhall.llm.set_join import join_tile
from tallyhall.llm.tasks import Columns, map_texts
from tallyhall.llm.words import split_on_whitespace
from tallyhall.operators.joins import lookup_join, skew_join
from tallyhall.scratch import Spool, spool, workspace

SHINGLE_WORDS = 5
THRESHOLD = Fraction(3, 4)

_CHUNK_BYTES = 2 * 2**20
_HASH_HALVES = ("high", "low")


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id` (its connected component's minimum id) and `n_links`.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a
    shingle forms a single shingle. A null, empty or blank text has no shingles and no links. The
    threshold is inclusive.
    Texts are never truncated. Duplicate ids keep the maximum text value. Rows with a null id and extra
    columns are ignored, and empty input gives an empty result.
    """
    components = similarity_join(docs, words, threshold).classes()
    return components.select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def similarity_join(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> Links:
    """Return the links used by `near_duplicates`, for callers that need the individual pairs."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    texts = corpus.texts(docs).withColumnRenamed("doc_id", "id")
    with workspace(docs.sparkSession) as materialize:
        exact_groups = materialize(
            corpus.find_exact_duplicates(texts, col("text"), materialize)
        )
        unique_texts = lookup_join(
            texts,
            exact_groups.filter(col("id") != col("original")).select("id"),
            ["id"],
            "anti",
        )
        isolated_docs = materialize(_find_isolated_docs(unique_texts, words, threshold))
        candidates = materialize(
            exact_groups.filter(col("id") == col("original"))
            .join(isolated_docs, "id", "anti")
            .drop("original")
        )
        shingle_sets = materialize(
            _build_shingle_sets(
                lookup_join(texts, candidates.select("id"), ["id"], "semi"),
                words,
                share=1,
            )
        )

        sorted_sets, equivalent_sets = _deduplicate_equivalent_sets(
            materialize(_sort_shared_by_frequency(shingle_sets).join(candidates, "id")),
            threshold,
            materialize,
        )
        members = spool(_assign_prefix_groups(sorted_sets, threshold))
        sizes = isolated_docs.unionByName(
            shingle_sets.drop("shingles")
        ).withColumnRenamed("id", "original")
        is_empty = col("size") == 0
        representative_cols = {
            "original": when(is_empty, col("id")).otherwise(
                coalesce("first_twin", "original")
            ),
            "copies": when(is_empty, 1).otherwise(coalesce("all_copies", "copies")),
        }
        membership = skew_join(
            exact_groups, sizes.join(equivalent_sets, "original", "left"), ["original"]
        ).withColumns(representative_cols)
        membership = spool(membership.drop("first_twin", "all_copies"))
    return Links(
        membership,
        partition_into_tiles(members, sorted_sets),
        partial(join_tile, threshold=threshold),
    )


def _build_shingle_sets(texts: DataFrame, words: int, share: float) -> DataFrame:
    """Return each text's distinct shingle count (`size`) and its `shingles` in the lowest `share` of the hash range."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def compute_shingles(chunk: pa.RecordBatch) -> Columns:
        vocabulary, codes, offsets = split_on_whitespace(chunk["text"])
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[codes]
        word_counts = np.diff(offsets)
        padding = np.where(word_counts > 0, np.maximum(words - word_counts, 0), 0)
        hashes = np.append(
            np.insert(hashes, offsets[1:].repeat(padding), 0),
            np.zeros(words, np.uint64),
        )
        shingles = np.zeros(len(hashes) - words, np.uint64)
        for position in range(words):
            shingles = mix_hash64(
                shingles + hashes[position : position + len(shingles)]
            )
        bounds = pairwise(sizes_to_offsets(word_counts + padding).tolist())
        shingle_sets = [
            distinct(shingles[start : max(start, end - words + 1)])
            for start, end in bounds
        ]
        samples = [
            shingle_set[: shingle_set.searchsorted(max_hash, "right")]
            for shingle_set in shingle_sets
        ]
        shingle_lists = to_list_array(
            np.concatenate(samples).view(np.int64),
            sizes_to_offsets(list(map(len, samples))),
        )
        return chunk["id"], list(map(len, shingle_sets)), shingle_lists

    return map_texts(
        texts,
        compute_shingles,
        "id long, size long, shingles array<long>",
        _CHUNK_BYTES,
    )


def _is_below_min_overlap(overlap: Column, threshold: Fraction) -> Column:
    """Check whether `overlap` is less than the number of shingles a set must share with any similar set."""
    return overlap * threshold.denominator < col("size") * threshold.numerator


def _find_isolated_docs(
    unique_texts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return the `id` and `size` of texts that provably have too many unique shingles to match any other text.

    The check needs only as many shingles as a prefix holds, so only about 1.5 times that many are
    shuffled. Texts for which this sample is inconclusive simply proceed to the join.
    """
    return (
        _build_shingle_sets(unique_texts, words, share=1.5 * float(1 - threshold))
        .select("id", col("size").cast("int"), explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("id").alias("id"),
            F.min("size").alias("size"),
            count("*").alias("holders"),
        )
        .filter(col("holders") == 1)
        .groupBy("id", col("size").cast("long").alias("size"))
        .agg(count("*").alias("own"))
        .filter(_is_below_min_overlap(col("size") - col("own"), threshold))
        .drop("own")
    )


def _sort_shared_by_frequency(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's `shared` shingles in ascending order of document frequency."""
    postings = shingle_sets.select("id", "size", explode("shingles").alias("shingle"))
    doc_frequencies = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    by_frequency = sort_array(collect_list(struct("holders", "shingle")))
    return (
        skew_join(postings, doc_frequencies, ["shingle"])
        .groupBy("id", "size")
        .agg(by_frequency["shingle"].alias("shared"))
    )


def _deduplicate_equivalent_sets(
    sorted_sets: DataFrame, threshold: Fraction, materialize: Spool
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate sets that are similar to each other and have the same size and shared shingles.

    Return the representative sets and a mapping from every set to its representative (`first_twin`).
    """
    overlap = size("shared").cast("long")
    meets_threshold = (
        overlap * threshold.denominator
        >= (2 * col("size") - overlap) * threshold.numerator
    )
    # Two differently seeded hashes form a 128-bit key. Sets below the threshold also hash their id, so they never merge.
    key_cols = [
        xxhash64(lit(half), "size", "shared", when(~meets_threshold, col("id"))).alias(
            half
        )
        for half in _HASH_HALVES
    ]
    keyed = materialize(
        sorted_sets.select(col("id").alias("original"), "copies", *key_cols)
    )
    groups = keyed.groupBy(*_HASH_HALVES).agg(
        F.min("original").alias("first_twin"), F.sum("copies").alias("all_copies")
    )
    equivalent_sets = materialize(
        skew_join(keyed, groups, _HASH_HALVES).select(
            "original", "first_twin", "all_copies"
        )
    )
    representatives = (
        equivalent_sets.filter(col("original") == col("first_twin"))
        .drop("first_twin")
        .toDF("id", "copies")
    )
    return (
        spool(lookup_join(sorted_sets.drop("copies"), representatives, ["id"])),
        equivalent_sets,
    )


def _assign_prefix_groups(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to the groups holding its prefix's posting lists, with the shingle positions as `probes`."""
    min_overlap = ceil(
        col("size").cast("decimal(20)") * threshold.numerator / threshold.denominator
    )
    prefix_length = greatest(size("shared") - min_overlap + 1, lit(0)).cast("int")
    postings = sorted_sets.select(
        "id",
        (8 * size("shared").cast("long")).alias("bytes"),
        posexplode(F.slice("shared", lit(1), prefix_length)).alias("place", "shingle"),
    )
    shingle_groups = postings.groupBy("shingle").agg(
        F.min("id").alias("group"), count("*").alias("entries")
    )
    assigned_postings = skew_join(
        postings, shingle_groups.filter(col("entries") > 1).drop("entries"), ["shingle"]
    )
    return assigned_postings.groupBy("id", "group", "bytes").agg(
        collect_list("place").alias("probes")
    )
