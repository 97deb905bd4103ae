"""Detect documents that contain exact or approximate matches of benchmark items."""

import math
import warnings
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyhall.llm import corpus
from tallyhall.llm.arrays import sizes_to_offsets
from tallyhall.llm.cgk import ItemIndex, VerbatimIndex
from tallyhall.llm.tasks import Columns, map_texts
from tallyhall.llm.words import split_alphanumeric_words, split_unspaced_scripts

MAX_EDITS = Fraction(1, 4)
MIN_WORDS = 5
MIN_BYTES = 20  # About five short English words or seven Chinese characters.
TARGET_RECALL = 0.999
BLOCK_BYTES = 4 * 2**20

_CHUNK_BYTES = 2 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edits: Fraction = MAX_EDITS,
    min_words: int = MIN_WORDS,
    target_recall: float = TARGET_RECALL,
    block_bytes: int = BLOCK_BYTES,
    min_bytes: int = MIN_BYTES,
) -> DataFrame:
    """Return the best match per `doc_id` and `item_id`, with its `edits`, `start_word` and exclusive `end_word`.

    An item matches a passage if their word-level edit distance is at most the fraction `max_edits` of the
    item's word count, ignoring case and punctuation. Ties go to the earliest passage. Items with fewer
    than `min_words` words must match exactly. In scripts without spaces, exact matches are also found
    inside words. Items with fewer than `min_words` words that total under `min_bytes` bytes of UTF-8 would
    match by chance, so they are skipped and a warning reports how many. Set `min_bytes=0` to search for
    every item that has at least one word.
    Items that share an id, which may be null, are variants of one item. Null and empty texts never match,
    and texts are never truncated. Duplicate document ids keep the maximum text value. Documents with a
    null id and extra columns are ignored, and empty input gives an empty result.

    The search does not shuffle the corpus. The benchmark is split by size into blocks of about
    `block_bytes`. Each block is indexed and broadcast, and takes one scan of the corpus.
    """
    if not 0 <= max_edits < 1:
        raise ValueError("max_edits is a share of an item's words, below 1")
    texts = corpus.texts(docs)
    items = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    items = items.filter(col("text").isNotNull())
    (total_bytes,) = items.agg(F.sum(octet_length("text"))).first()
    num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), 1)

    def search_block(block: int) -> tuple[DataFrame, int]:
        table = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block)
            .distinct()
            .toArrow()
        )
        item_ids, item_texts = table.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        ).columns
        item_texts = item_texts.combine_chunks()
        indexes = [ItemIndex(item_texts, max_edits, min_words, target_recall)]
        is_verbatim, is_skipped = _get_verbatim_and_skipped_masks(
            item_texts, min_words, min_bytes
        )
        if is_verbatim.any():
            indexes.append(VerbatimIndex(pc.if_else(is_verbatim, item_texts, "")))
        broadcast_indexes = docs.sparkSession.sparkContext.broadcast(
            (indexes, item_ids.combine_chunks())
        )

        def find_matches(chunk: pa.RecordBatch) -> Columns:
            item_indexes, ids = broadcast_indexes.value
            hits = [
                hit for index in item_indexes for hit in index.search(chunk["text"])
            ]
            doc_rows, item_rows, *match_columns = (
                np.array(hits, np.int64).reshape(-1, 5).T
            )
            return chunk["doc_id"].take(doc_rows), ids.take(item_rows), *match_columns

        schema = "doc_id long, item_id long, edits int, start_word int, end_word int"
        return map_texts(texts, find_matches, schema, _CHUNK_BYTES), int(
            is_skipped.sum()
        )

    block_matches, skipped_counts = zip(*map(search_block, range(num_blocks)))
    if any(skipped_counts):
        reason = f"no words, or under {min_words} words and under {min_bytes} bytes"
        warnings.warn(
            f"benchmark items not searched ({reason}): {sum(skipped_counts)}",
            stacklevel=2,
        )
    best_match = F.min(struct("edits", "start_word", "end_word")).alias("closest")
    matches = (
        reduce(DataFrame.unionByName, block_matches)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
    )
    return matches.select("doc_id", "item_id", "closest.*")


def _get_verbatim_and_skipped_masks(
    items: pa.Array, min_words: int, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the items that need exact search (approximate search could miss them) and the items to skip."""
    words = split_alphanumeric_words(items)
    word_counts = np.diff(words.offsets)
    byte_counts = np.diff(
        sizes_to_offsets(pc.binary_length(words.vocabulary).to_numpy()[words.codes])[
            words.offsets
        ]
    )
    is_unspaced = np.diff(split_unspaced_scripts(words)[0].offsets) > word_counts
    has_few_words = word_counts < max(min_words, 1)
    is_skipped = has_few_words & (byte_counts < max(min_bytes, 1))
    return (has_few_words | is_unspaced) & ~is_skipped, is_skipped
